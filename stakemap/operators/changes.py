"""Upserts and deletes keyed by symbol.

Updates are applied in *change order*: by ``changed_at``, then ``update_id``. Out-of-order and
duplicate delivery do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from stakemap.functions.values import marker_to_null, to_utc_date
from stakemap.operators.joins import union_by_name
from stakemap.operators.ranking import last_by
from stakemap.schemas import quoted

CHANGE_ORDER = ("changed_at", "update_id")
OPERATIONS = ("upsert", "delete")
LATE_AFTER_HOURS = 24


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the cleaned updates that have a symbol and a known operation."""
    return updates.where(col("symbol").isNotNull() & col("op").isin(*OPERATIONS))


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the raw or cleaned updates that lack a symbol or a known operation."""
    return updates.where(_is_invalid())


def _is_invalid() -> Column:
    is_unknown_op = col("op").isNull() | ~col("op").isin(*OPERATIONS)
    return marker_to_null("symbol").isNull() | is_unknown_op


def is_late() -> Column:
    """Check whether an update's delay exceeds ``LATE_AFTER_HOURS``, regardless of other updates."""
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    return delay_micros > LATE_AFTER_HOURS * 3600 * 10**6


def summarize_feed_health(updates: DataFrame) -> DataFrame:
    """Count distinct, duplicate, invalid and late updates per arrival date."""
    update_counts = updates.groupBy(
        "update_id",
        to_utc_date("received_at").alias("received_on"),
        _is_invalid().alias("is_invalid"),
        is_late().alias("is_late"),
    ).count()
    return update_counts.groupBy("received_on").agg(
        expr("count(1) AS num_updates"),
        expr("sum(count - 1) AS num_copies"),
        expr("count_if(is_invalid) AS num_invalid"),
        expr("count_if(is_late) AS num_late"),
    )


def latest_changes(valid: DataFrame) -> DataFrame:
    """Return the latest update per symbol.

    Deletes are kept as tombstones so that a late-arriving upsert cannot undo them.
    """
    return last_by(valid, ["symbol"], CHANGE_ORDER)


def apply_changes(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to companies. Both inputs have one row per symbol.

    Columns missing from the updates, such as the business summary, keep their existing values.
    """
    unchanged = companies.join(changes.select("symbol"), "symbol", "left_anti")
    upserted = changes.where("op = 'upsert'").drop("op")
    preserved_cols = [
        quoted(name) for name in companies.columns if name not in changes.columns
    ]
    if preserved_cols:
        matched = companies.join(upserted.select("symbol"), "symbol", "left_semi")
        upserted = upserted.join(
            matched.select("symbol", *preserved_cols), "symbol", "left"
        )
    return union_by_name([unchanged, upserted])


def compute_row_deltas(
    companies: DataFrame, applied: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the rows that incoming updates retract (``sign`` -1) and insert (``sign`` 1).

    ``incoming`` has one valid update per symbol; ``applied`` holds previously applied updates.
    """
    existing = union_by_name([companies.withColumn("op", lit("upsert")), applied])
    existing = existing.join(incoming, "symbol", "left_semi").withColumn(
        "is_known", lit(True)
    )
    columns_sql = ", ".join(
        quoted(name) for name in companies.columns if name in incoming.columns
    )
    # Base company rows have null change order columns, so they sort before any update.
    latest_row_sql = f"max_by(IF(op = 'upsert', struct({columns_sql}), NULL), struct({', '.join(CHANGE_ORDER)}))"
    return (
        union_by_name([existing, incoming])
        .groupBy("symbol")
        .agg(
            expr(f"{latest_row_sql} FILTER (WHERE is_known) AS old"),
            expr(f"{latest_row_sql} AS new"),
        )
        .selectExpr("stack(2, -1, old, 1, new) AS (sign, moved)")
        .where("moved IS NOT NULL")
        .select("sign", "moved.*")
    )
