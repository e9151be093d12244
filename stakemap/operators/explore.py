"""Drill-down queries: filters, filter options and company profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from stakemap.functions.formatting import percentage, scientific, two_decimals
from stakemap.functions.ordering import ascending
from stakemap.functions.places import location_label
from stakemap.operators.joins import create_single_row_df
from stakemap.operators.ranking import first_by, number_rows, window_row_number
from stakemap.operators.totals import with_all_choice
from stakemap.schemas import (
    LOCATION_COLUMNS,
    SUMMARY_COLUMN,
    column_names,
    require_columns,
)

# The first option in each filter's list, which disables that filter.
ALL_CHOICES = {"country": "All Countries", "sector": "All Sectors"}
NO_SUMMARY = "No summary available."


def filter_holdings(
    holdings: DataFrame,
    country: str | None = None,
    sector: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Filter holdings by exact match. ``None`` disables a filter, so null values are kept too."""
    for name, value in (("country", country), ("sector", sector), ("symbol", symbol)):
        if value is not None:
            holdings = holdings.where(col(name) == value)
    return holdings


def distinct_values(holdings: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values as ``choice``, numbered by ``sort_no``."""
    values = (
        holdings.select(col(column).alias("choice"))
        .where("choice IS NOT NULL")
        .distinct()
    )
    return values.select(
        window_row_number(ascending("choice")).alias("sort_no"), "choice"
    )


def options_with_all(holdings: DataFrame, column: str) -> DataFrame:
    """Return a filter's options: the "All" option followed by the column's distinct values."""
    all_option = create_single_row_df(
        holdings.sparkSession, lit(1), lit(ALL_CHOICES[column])
    )
    values = distinct_values(holdings, column).selectExpr("sort_no + 1", "choice")
    return all_option.union(values).toDF("sort_no", "choice")


def sector_options(holdings: DataFrame, country: str | None = None) -> DataFrame:
    """Return the sector options for the selected country."""
    return distinct_values(filter_holdings(holdings, country), "sector")


def symbol_options(
    holdings: DataFrame, sector: str, country: str | None = None
) -> DataFrame:
    """Return the symbol options for the selected sector and optional country."""
    symbols = filter_holdings(holdings, country, sector).selectExpr("symbol AS choice")
    distinct_symbols = symbols.where("choice IS NOT NULL").distinct()
    return number_rows(distinct_symbols, ascending("choice"), name="sort_no").select(
        "sort_no", "choice"
    )


def sector_options_by_country(holdings: DataFrame) -> DataFrame:
    """Return the sector options for each ``country_choice``, where null means all countries."""
    choices = with_all_choice(holdings.where("sector IS NOT NULL"), "country")
    return (
        choices.select("country_choice", "sector")
        .distinct()
        .withColumn(
            "sort_no", window_row_number(ascending("sector"), ["country_choice"])
        )
    )


def symbol_options_by_choice(holdings: DataFrame) -> DataFrame:
    """Return the symbol options for each ``country_choice`` and sector."""
    choices = with_all_choice(_filter_selectable(holdings), "country")
    symbols = choices.select("country_choice", "sector", "symbol").distinct()
    return number_rows(
        symbols, ascending("symbol"), ["country_choice", "sector"], "sort_no"
    )


def _filter_selectable(holdings: DataFrame) -> DataFrame:
    return holdings.where("sector IS NOT NULL AND symbol IS NOT NULL")


def get_selected_company(
    holdings: DataFrame,
    sector: str | None = None,
    symbol: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return the first matching row in file order, or an empty DataFrame.

    An omitted sector or symbol defaults to its first option, as on initial page load.
    """
    matches = _filter_selectable(filter_holdings(holdings, country, sector, symbol))
    return matches.orderBy("sector", "symbol", "row_id").limit(1)


def select_profile_fields(holdings: DataFrame) -> DataFrame:
    """Select the profile fields, with fallbacks for null or missing string columns."""
    require_columns(
        holdings, ("row_id", "sector", "symbol", "weight"), "The holdings table"
    )
    available_columns = column_names(holdings)
    fallbacks = {
        "longname": "symbol",
        **dict.fromkeys(("industry", *LOCATION_COLUMNS), "''"),
        SUMMARY_COLUMN: f"'{NO_SUMMARY}'",
    }
    return holdings.selectExpr(
        "sector",
        "symbol",
        "row_id",
        *[
            f"coalesce({name if name in available_columns else 'NULL'}, {fallback}) AS {name}"
            for name, fallback in fallbacks.items()
        ],
        "weight",
        (
            "marketcapbillions"
            if "marketcapbillions" in available_columns
            else "marketcap"
        ),
        *available_columns & {"revenuegrowth"},
    )


def format_profiles(holdings: DataFrame) -> DataFrame:
    """Format each row as the display fields of a company profile.

    If ``marketcapbillions`` is missing, the raw market cap is shown in scientific notation. If
    ``revenuegrowth`` is missing, growth is omitted.
    """
    available_columns = column_names(holdings)
    has_billions = "marketcapbillions" in available_columns
    display_fields = {
        "title": F.expr("concat(longname, ' (', symbol, ')')"),
        "weight_text": two_decimals("weight"),
        "marketcap_text": (
            two_decimals("marketcapbillions")
            if has_billions
            else scientific("marketcap")
        ),
        **(
            {"growth_text": percentage("revenuegrowth")}
            if "revenuegrowth" in available_columns
            else {}
        ),
        "sector_line": F.expr("concat('Sector: ', sector, ' | Industry: ', industry)"),
        "headquarters_line": concat(lit("Headquarters: "), location_label()),
        "summary": col(SUMMARY_COLUMN),
    }
    return select_profile_fields(holdings).select(
        "sector",
        "symbol",
        "row_id",
        *[expr.alias(name) for name, expr in display_fields.items()],
    )


def company_drilldown(
    holdings: DataFrame, sector: str, symbol: str, country: str | None = None
) -> DataFrame:
    """Return one company's profile, or an empty DataFrame if nothing matches."""
    return format_profiles(get_selected_company(holdings, sector, symbol, country))


def company_profiles(holdings: DataFrame) -> DataFrame:
    """Return a profile for every selectable sector and symbol pair."""
    fields = select_profile_fields(_filter_selectable(holdings))
    return format_profiles(first_by(fields, ["symbol", "sector"], ["row_id"]))
