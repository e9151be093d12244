"""The dashboard job: compute the data for each panel from a user's selections."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stakemap.functions.places import location_label
from stakemap.operators import cities, explore, summaries
from stakemap.operators.joins import union_by_name
from stakemap.operators.totals import ALLOCATION_METRICS
from stakemap.plans.transform import ServingTables, load_serving_tables
from stakemap.schemas import COORDINATE_COLUMNS, LOCATION_COLUMNS
from stakemap.sources.scratch import cached, materialize
from stakemap.sources.store import run_concurrently

# Prune the enriched table to the columns the overview needs, mainly to drop the long summaries.
_OVERVIEW_COLUMNS = (
    "row_id",
    "symbol",
    "sector",
    *LOCATION_COLUMNS,
    *COORDINATE_COLUMNS,
    "marketcap",
    "revenuegrowth",
    "weight",
)


@dataclass(frozen=True)
class DashboardControls:
    """The user's control values. Defaults match the initial page load."""

    metric: str = "total_weight"
    direction: str = "descending"
    country: str | None = None
    sector: str | None = None
    symbol: str | None = None
    map_sector: str | None = None


@dataclass(frozen=True)
class Dashboard:
    """Exposes each panel as a lazy query for a front end to render."""

    tables: ServingTables
    choices: DashboardControls = DashboardControls()

    def headline(self) -> DataFrame:
        """Return the company, sector and country counts and the total weight."""
        return summaries.headline_metrics(self.tables.enriched)

    def sectors(self) -> DataFrame:
        """Return the ranked sectors for the sector bar chart."""
        summary = summaries.get_or_compute_sector_summary(
            self.tables.sector_summary, self.tables.enriched
        )
        return summaries.rank_sectors(
            summary, [self.choices.metric], [self.choices.direction]
        )

    def countries(self) -> DataFrame:
        """Return the ranked countries for the country bar chart."""
        summary = summaries.get_or_compute_country_summary(
            self.tables.country_summary, self.tables.enriched
        )
        return summaries.rank_countries(summary)

    def selection(self) -> DashboardControls:
        """Resolve each dropdown to the requested value if available, otherwise its first option.

        For country and map sector the first option is ``None``, meaning no filter. An empty
        dropdown also resolves to ``None``.
        """
        enriched = self.tables.enriched
        requested = self.choices
        country, map_sector = enriched.select(
            _choice_if_available("country", requested.country),
            _choice_if_available("sector", requested.map_sector),
        ).first()
        country_holdings = explore.filter_holdings(enriched, country)
        sector = _resolve_selection(country_holdings, "sector", requested.sector)
        symbol = _resolve_selection(
            country_holdings.where(col("sector") == sector), "symbol", requested.symbol
        )
        return replace(
            requested,
            country=country,
            sector=sector,
            symbol=symbol,
            map_sector=map_sector,
        )

    def options(self) -> dict[str, DataFrame]:
        """Return each dropdown's options as ``sort_no``, ``choice`` and ``is_selected``."""
        return self._options(self.selection())

    def _options(self, selected: DashboardControls) -> dict[str, DataFrame]:
        enriched = self.tables.enriched
        sector_holdings = enriched.where(col("sector") == selected.sector)
        dropdowns = {
            "country": explore.options_with_all(enriched, "country"),
            "sector": explore.sector_options(enriched, selected.country),
            "symbol": explore.symbol_options(
                sector_holdings, selected.sector, selected.country
            ),
            "map_sector": explore.options_with_all(enriched, "sector"),
        }
        for name, options_df in dropdowns.items():
            is_all_option = (col("sort_no") == 1) & lit(
                name in ("country", "map_sector")
            )
            is_selected = when(~is_all_option, col("choice")).eqNullSafe(
                getattr(selected, name)
            )
            dropdowns[name] = options_df.withColumn("is_selected", is_selected)
        return dropdowns

    def controls(self) -> DataFrame:
        """Return the dropdown options and city details, with one row per ``panel`` and item."""
        selected = self.selection()
        city_details = (
            replace(self, choices=selected)
            .cities()
            .withColumn("choice", location_label())
        )
        panels = self._options(selected) | {
            "city_details": city_details.withColumnRenamed("rank_no", "sort_no")
        }
        combined_df = union_by_name(
            df.withColumn("panel", lit(name)) for name, df in panels.items()
        )
        return combined_df.selectExpr(
            "panel",
            "sort_no",
            "choice AS item",
            "is_selected IS TRUE AS is_selected",
            *ALLOCATION_METRICS,
        )

    def company(self) -> DataFrame:
        """Return the enriched row for the selected company."""
        requested = self.choices
        return explore.get_selected_company(
            self.tables.enriched, requested.sector, requested.symbol, requested.country
        )

    def profile(self) -> DataFrame:
        """Return the selected company, formatted for display."""
        return explore.format_profiles(self.company())

    def cities(self) -> DataFrame:
        """Return the city markers for the map."""
        return cities.city_map(self.tables.enriched, sector=self.choices.map_sector)

    def center(self) -> DataFrame:
        """Return the coordinates of the map center."""
        return cities.map_center(self.cities())

    def overview(self) -> DataFrame:
        """Union all panels into one table of ``panel``, ``sort_no``, ``item`` and ``amount``."""
        markers = materialize(self.cities())
        panels = {
            "headline": _unpivot_entries(
                self.headline(),
                companies="total_companies",
                sectors="total_sectors",
                countries="total_countries",
                total_weight="total_weight",
            ),
            "sectors": self.sectors().select("rank_no", "sector", "metric_value"),
            "countries": self.countries().select("rank_no", "country", "total_weight"),
            "company": self.company().selectExpr("1L", "symbol", "weight"),
            "cities": markers.select("rank_no", location_label(), "total_marketcap"),
            "center": _unpivot_entries(
                cities.map_center(markers), lat="center_lat", lon="center_lon"
            ),
        }
        return union_by_name(
            df.toDF("sort_no", "item", "amount").select(lit(panel).alias("panel"), "*")
            for panel, df in panels.items()
        )


def _choice_if_available(column: str, choice: str | None) -> Column:
    return F.max(when(col(column) == choice, col(column)))


def _resolve_selection(df: DataFrame, column: str, choice: str | None) -> str | None:
    return df.agg(
        coalesce(_choice_if_available(column, choice), F.min(column))
    ).first()[0]


def _unpivot_entries(df: DataFrame, **item_columns: str) -> DataFrame:
    stack_args = ", ".join(
        f"{sort_no}L, '{item}', double({column})"
        for sort_no, (item, column) in enumerate(item_columns.items(), 1)
    )
    return df.selectExpr(f"stack({len(item_columns)}, {stack_args})")


def run_dashboard(
    spark: SparkSession, folder: str, choices: DashboardControls = DashboardControls()
) -> DataFrame:
    """Read the stored serving tables once and compute the overview of all panels."""
    tables = load_serving_tables(spark, folder)
    with cached(tables.enriched.select(*_OVERVIEW_COLUMNS)) as enriched:
        return materialize(
            Dashboard(tables._replace(enriched=enriched), choices).overview()
        )


def run_selections(
    spark: SparkSession, folder: str, views: Mapping[str, DashboardControls]
) -> DataFrame:
    """Read the stored enriched table once and compute the controls for each named view."""
    tables = load_serving_tables(spark, folder)
    with cached(tables.enriched.select(*_OVERVIEW_COLUMNS)) as enriched:

        def build_controls(name: str) -> DataFrame:
            dashboard = Dashboard(tables._replace(enriched=enriched), views[name])
            return dashboard.controls().select(lit(name).alias("view_name"), "*")

        return materialize(
            union_by_name(
                run_concurrently(
                    spark, [partial(build_controls, name) for name in views]
                )
            )
        )
