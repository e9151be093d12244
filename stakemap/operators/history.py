"""Reconstruct historical holdings from the initial snapshot and its updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, last, lead

from stakemap.functions.values import to_utc_date
from stakemap.operators.changes import CHANGE_ORDER, filter_valid_updates
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.operators.ranking import SortedGroups, last_by
from stakemap.operators.totals import (
    COMPANY_COUNT_METRIC,
    MARKETCAP_METRIC,
    WEIGHT_METRIC,
    compute_subtotals,
    build_rollup_exprs,
    without_nan,
)
from stakemap.schemas import LOCATION_COLUMNS

TRACKED_COLUMNS = ("sector", "industry", *LOCATION_COLUMNS)

# Days are numbered from 0001-01-01, so 22 bits cover every date through year 9999.
_DAY_BITS = 22
_DAY_NUMBER_SQL = "unix_date(as_of) - unix_date(DATE '0001-01-01')"


def company_history(
    holdings: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per period a symbol exists with the same tracked values.

    ``valid_from`` is null for a version from the initial snapshot, and ``valid_to`` is null for a
    version that is still current.
    """
    values_sql = f"struct({', '.join(tracked_columns)})"
    snapshot = get_first_row_per_symbol(holdings, *tracked_columns).selectExpr(
        "symbol", f"{values_sql} AS values"
    )
    changes = filter_valid_updates(updates).selectExpr(
        "symbol", *CHANGE_ORDER, f"IF(op = 'upsert', {values_sql}, NULL) AS values"
    )
    events = union_by_name(
        [snapshot, last_by(changes, ["symbol", "changed_at"], ["update_id"])]
    )
    transitions = (
        SortedGroups.sort(
            events.drop("update_id"), [asc_nulls_first("changed_at")], ["symbol"]
        )
        .with_previous("previous", col("values"))
        .where("NOT values <=> previous")
        .with_next("valid_to", col("changed_at"))
        .with_sums(stretches=expr("int(values IS NOT NULL)"))
        .rows()
    )
    return transitions.where("values IS NOT NULL").selectExpr(
        "symbol",
        "stretches_before + 1 AS version_no",
        "values.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def _get_end_of_day_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the last update per symbol and UTC day, reducing even hot keys to one row per day."""
    changes = filter_valid_updates(updates).select(
        "symbol",
        to_utc_date("changed_at").alias("as_of"),
        *CHANGE_ORDER,
        "op",
        *columns,
    )
    return last_by(changes, ["symbol", "as_of"], CHANGE_ORDER)


def daily_sector_allocation(holdings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute end-of-day weight, market cap and company count per sector for each day with changes.

    A running sum of deltas would accumulate rounding errors and could never subtract an infinity.
    Instead, each row's validity interval is split into aligned blocks of 1, 2, 4, ... days (dyadic
    intervals), and each day sums the blocks that contain it.
    """
    columns = ("sector", "weight", "marketcap")
    metrics = WEIGHT_METRIC | MARKETCAP_METRIC | COMPANY_COUNT_METRIC
    snapshot = get_first_row_per_symbol(holdings, *columns).selectExpr(
        "*", "'upsert' AS op", "0 AS since"
    )
    changes = _get_end_of_day_updates(updates, columns).withColumn(
        "since", expr(_DAY_NUMBER_SQL)
    )
    end_day = lead("since", 1, 2**_DAY_BITS).over(
        Window.partitionBy("symbol").orderBy("since")
    )
    intervals = (
        union_by_name([snapshot, changes])
        .withColumn("until", end_day)
        .where("op = 'upsert'")
    )

    levels_sql = f"explode(sequence(0, {_DAY_BITS})) AS level"
    # Of the full blocks in an interval, select those at either end that no larger block covers.
    boundary_blocks_sql = "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))) AS block"
    blocks = (
        compute_subtotals(intervals, ["sector", "since", "until"], metrics)
        .selectExpr("*", levels_sql)
        .selectExpr(
            "*", "-shiftright(-since, level) AS low", "shiftright(until, level) AS high"
        )
        .where("low < high")
        .selectExpr("*", boundary_blocks_sql)
        .where("block IS NOT NULL")
        .groupBy("sector", "level", "block")
        .agg(*build_rollup_exprs(metrics))
    )
    days = (
        filter_valid_updates(updates)
        .select(to_utc_date("changed_at").alias("as_of"))
        .distinct()
        .selectExpr("as_of", levels_sql)
        .selectExpr("*", f"shiftright({_DAY_NUMBER_SQL}, level) AS block")
    )
    daily_blocks = days.join(blocks, ["level", "block"])
    return without_nan(
        daily_blocks.groupBy("as_of", "sector").agg(*build_rollup_exprs(metrics))
    )


def join_point_in_time(
    df: DataFrame,
    holdings: DataFrame,
    updates: DataFrame,
    columns: Sequence[str] = ("sector", "currentprice", "marketcap"),
) -> DataFrame:
    """Join each row to the values its ``symbol`` had at the end of its ``as_of`` date.

    ``origin`` records their source: ``update``, ``deleted``, ``holdings`` or ``unknown``.
    Each symbol and date is looked up once, on a timeline with at most two entries per day.
    """

    def build_state_sql(origin_sql: str, update_id_sql: str, exists_sql: str) -> str:
        values_sql = ", ".join(
            f"IF({exists_sql}, {name}, NULL) AS {name}" for name in columns
        )
        return f"struct({origin_sql} AS origin, {update_id_sql} AS update_id, {values_sql}) AS state"

    snapshot = get_first_row_per_symbol(holdings, *columns).selectExpr(
        "symbol", build_state_sql("'holdings'", "bigint(NULL)", "true")
    )
    changes = _get_end_of_day_updates(updates, columns).selectExpr(
        "symbol",
        "as_of",
        build_state_sql(
            "IF(op = 'upsert', 'update', 'deleted')", "update_id", "op = 'upsert'"
        ),
    )
    lookup_keys = df.selectExpr("symbol", "as_of", "true AS is_asked").distinct()
    running_window = Window.partitionBy("symbol").orderBy("as_of", "is_asked")
    as_of_values = (
        union_by_name([snapshot, changes, lookup_keys])
        .withColumn("state", last("state", ignorenulls=True).over(running_window))
        .where("is_asked")
        .select("symbol", "as_of", "state.*")
    )
    return null_safe_join(df, as_of_values, ["symbol", "as_of"], "left").fillna(
        {"origin": "unknown"}
    )
