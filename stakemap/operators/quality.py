"""Data quality checks on the holdings, for errors that aggregations would silently hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from stakemap.functions.values import fold, marker_to_null, to_number
from stakemap.operators.cleaning import clean
from stakemap.operators.joins import null_safe_join, create_single_row_df, union_by_name
from stakemap.operators.ranking import first_by
from stakemap.operators.totals import (
    HOLDING_COUNT_METRIC,
    WEIGHT_METRIC,
    build_agg_exprs,
    compute_subtotals,
    without_nan,
)
from stakemap.schemas import (
    ATTRIBUTE_COLUMNS,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    quoted,
    require_columns,
)
from stakemap.sources.scratch import materialize

# Each rule is (error type, applicable columns, failure condition on the parsed value and raw text).
_VALIDATION_RULES = (
    (
        "missing",
        ("symbol", "sector", "country", "marketcap", "weight"),
        "{text} IS NULL",
    ),
    ("unreadable", MEASURE_COLUMNS, "{text} IS NOT NULL AND {value} IS NULL"),
    ("negative", ("currentprice", "marketcap", "fulltimeemployees"), "{value} < 0"),
    ("out_of_range", ("weight",), "{value} NOT BETWEEN 0 AND 1"),
    ("repeated", ("symbol",), "row_id > first_row_id"),
)


def mark_duplicates(holdings: DataFrame) -> DataFrame:
    """Add ``first_row_id`` to raw or cleaned holdings; it is null unless the symbol is duplicated.

    Only duplicated symbols are joined back, which avoids shuffling the wide rows as long as there
    are few such symbols. Cache the result before deriving several outputs from it.
    """
    keyed_df = holdings.withColumn("_symbol", marker_to_null("symbol"))
    duplicates_df = (
        keyed_df.where("_symbol IS NOT NULL")
        .groupBy("_symbol")
        .agg(expr("min(row_id) AS first_row_id"), expr("count(1) AS num_rows"))
        .where("num_rows > 1")
        .drop("num_rows")
    )
    return null_safe_join(
        keyed_df, materialize(duplicates_df), ["_symbol"], "left"
    ).drop("_symbol")


def apply_validation_rules(raw_df: DataFrame) -> DataFrame:
    """Add a ``problems`` array to the raw holdings, with at most one error per column."""
    require_columns(raw_df, ("row_id", *REQUIRED_COLUMNS), "The holdings table")
    checked_cols = [
        name
        for name in REQUIRED_COLUMNS
        if any(name in rule[1] for rule in _VALIDATION_RULES)
    ]
    parsed_cols = {f"_{name}_text": marker_to_null(name) for name in checked_cols}
    parsed_cols |= {f"_{name}_value": to_number(name) for name in MEASURE_COLUMNS}
    errors_sql = (
        f"concat({', '.join(map(_column_errors_sql, checked_cols))}) AS problems"
    )
    return (
        mark_duplicates(raw_df)
        .withColumns(parsed_cols)
        .selectExpr(*map(quoted, raw_df.columns), errors_sql)
    )


def _column_errors_sql(name: str) -> str:
    """Build SQL for an array holding the column's first validation error, empty if it is valid."""
    cases = [
        f"WHEN {condition.format(text=f'_{name}_text', value=f'_{name}_value')} THEN "
        f"array(struct('{name}' AS column_name, '{error_type}' AS problem, {name} AS raw_text))"
        for error_type, columns, condition in _VALIDATION_RULES
        if name in columns
    ]
    return f"CASE {' '.join(cases)} ELSE array() END"


def split_by_validity(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Split into cleaned valid rows (``sound``) and raw rows with their errors (``quarantine``)."""
    return {
        "sound": clean(validated_df.where("size(problems) = 0").drop("problems")),
        "quarantine": validated_df.where("size(problems) > 0"),
    }


def explode_validation_errors(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per holding and validation error."""
    return quarantine_df.selectExpr("row_id", "inline(problems)")


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile string columns: null, null-marker, unparseable and distinct counts, min and max."""
    string_cols = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    is_measure = col("column_name").isin(*MEASURE_COLUMNS)
    # Compare long strings by hash to avoid shuffling them.
    text_or_hash = expr("IF(octet_length(text) < 64, text, sha2(text, 256))")
    count_metrics = {"rows": "count(1)", "raws": "count(raw)", "texts": "count(text)"}
    value_counts_df = (
        raw_df.unpivot([], list(map(quoted, string_cols)), "column_name", "raw")
        .withColumn("text", marker_to_null("raw"))
        .groupBy(
            "column_name",
            when(is_measure, to_number("raw")).alias("number"),
            when(~is_measure, text_or_hash).alias("label"),
        )
        .agg(*build_agg_exprs(count_metrics))
    )
    # Add zero-count rows so that every column is reported even if the table is empty.
    zeros = [lit(0).alias(name) for name in count_metrics]
    zero_counts_df = create_single_row_df(
        raw_df.sparkSession, explode(lit(string_cols)).alias("column_name"), *zeros
    )
    has_value = "number IS NOT NULL OR label IS NOT NULL"
    return (
        union_by_name([value_counts_df, zero_counts_df])
        .groupBy("column_name")
        .agg(
            expr("sum(rows - raws) AS num_null"),
            expr("sum(raws - texts) AS num_markers"),
            expr(f"sum(IF({has_value}, 0, texts)) AS num_unreadable"),
            expr(f"sum(IF({has_value}, texts, 0)) AS num_values"),
            expr(f"count_if({has_value}) AS num_distinct"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )
    )


def split_duplicates(marked_df: DataFrame) -> dict[str, DataFrame]:
    """Deduplicate by symbol, returning each symbol's first row in ``kept``.

    Later rows and rows with a null symbol go to ``set_aside``. Each kept row includes its symbol's
    row count and a flag for conflicting attribute values.
    """
    attributes_sql = f"struct({', '.join(ATTRIBUTE_COLUMNS)})"
    metrics = {
        "num_rows": "count(1)",
        "is_conflicting": f"min({attributes_sql}) != max({attributes_sql})",
    }
    duplicate_stats_df = (
        marked_df.where("first_row_id IS NOT NULL")
        .groupBy("symbol")
        .agg(*build_agg_exprs(metrics))
    )
    unique_df = marked_df.where("symbol IS NOT NULL AND first_row_id IS NULL")
    deduplicated_dfs = [
        unique_df.selectExpr("*", "1L AS num_rows", "false AS is_conflicting"),
        marked_df.where("row_id = first_row_id").join(duplicate_stats_df, "symbol"),
    ]
    return {
        "kept": union_by_name(deduplicated_dfs).drop("first_row_id"),
        "set_aside": marked_df.where("symbol IS NULL OR row_id > first_row_id"),
    }


def spelling_variants(
    holdings: DataFrame, columns: Sequence[str] = ("sector", "industry", "country")
) -> DataFrame:
    """Find values that differ from a more frequent one only by case or padding, with their weight.

    Each variant appears as a separate bar in the charts; use this report to correct them.
    """
    unpivoted_df = holdings.unpivot("weight", list(columns), "column_name", "value")
    spellings_df = compute_subtotals(
        unpivoted_df.where("value IS NOT NULL"),
        ["column_name", "value"],
        HOLDING_COUNT_METRIC | WEIGHT_METRIC,
    ).withColumn("folded", fold("value"))
    group_keys = ["column_name", "folded"]
    canonical_df = first_by(spellings_df, group_keys, [-col("num_holdings"), "value"])
    variants_df = spellings_df.join(
        canonical_df.selectExpr(*group_keys, "value AS usual_value"), group_keys
    )
    return without_nan(
        variants_df.where("value != usual_value").select(
            "column_name", "value", "usual_value", *HOLDING_COUNT_METRIC, *WEIGHT_METRIC
        )
    )
