"""Change detection between two holdings snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from stakemap.operators.cleaning import coerce_numbers
from stakemap.operators.joins import union_by_name
from stakemap.schemas import ATTRIBUTE_COLUMNS, column_names


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` symbols, comparing each symbol's first row.

    Comparisons are null-safe, measures are compared numerically, and missing columns are treated
    as null. Both snapshots are reduced in one aggregation, avoiding join skew on hot symbols.
    """
    combined_df = union_by_name(
        [
            _prepare_for_diff(old_df, is_new=False),
            _prepare_for_diff(new_df, is_new=True),
        ]
    )
    changed_cols_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in ATTRIBUTE_COLUMNS
    )
    output_fields = [
        f"{side}.{name}" for name in ("weight", "marketcap") for side in ("old", "new")
    ]
    return (
        combined_df.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            expr("min_by(company, row_id) FILTER (WHERE NOT is_new) AS old"),
            expr("min_by(company, row_id) FILTER (WHERE is_new) AS new"),
        )
        .selectExpr(
            "symbol",
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change_type",
            f"IF(change_type = 'changed', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
            *[f"{field} AS {field.replace('.', '_')}" for field in output_fields],
        )
        .where("NOT changed_columns <=> ''")
    )


def _prepare_for_diff(holdings: DataFrame, is_new: bool) -> DataFrame:
    missing_cols = set(ATTRIBUTE_COLUMNS) - column_names(holdings)
    typed_df = coerce_numbers(
        holdings.selectExpr("*", *[f"string(NULL) {name}" for name in missing_cols])
    )
    company = struct(*[col(name).alias(name) for name in ATTRIBUTE_COLUMNS]).alias(
        "company"
    )
    return typed_df.select("symbol", "row_id", company, lit(is_new).alias("is_new"))
