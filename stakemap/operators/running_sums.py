"""Incremental sums that support exact retraction of values.

Subtracting from a floating-point sum leaves rounding error that accumulates across batches, and an
infinity can never be retracted. Each sum is therefore stored as a few *terms*: integer multiples
of a power of two, one term per magnitude bucket. These can be added and subtracted exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A double has a 53-bit mantissa, so eight binary exponents can share a scale and fit in a bigint.
# Each infinity is counted under its own sentinel exponent, large enough to overflow to infinity.
_EXPONENT_SQL = """CASE value WHEN double('inf') THEN 2000 WHEN double('-inf') THEN 2001
            ELSE greatest(floor(log2(abs(value)) / 8) * 8 - 53, -1074) END"""
_MANTISSA_SQL = "bigint(IF(power < 2000, value / pow(2, power), signum(value)))"


def to_sum_terms(
    df: DataFrame, by: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Convert rows to terms that add (``sign`` 1) or retract (``sign`` -1) their values."""
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in metrics.items()
    )
    return (
        df.selectExpr(
            *by, "sign", f"stack({len(metrics)}, {stack_args}) AS (figure, value)"
        )
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_EXPONENT_SQL} AS power")
        .selectExpr(
            *by, "figure", "power", f"sign * {_MANTISSA_SQL} AS units", "sign AS count"
        )
    )


def merge_terms(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge terms by group, metric and exponent, dropping those that cancel out."""
    merged_df = terms.groupBy(*by, "figure", "power").agg(
        F.expr("sum(cast(units AS decimal(38))) AS units"),
        F.expr("sum(count) AS count"),
    )
    return merged_df.where("count != 0 OR units != 0")


def aggregate_sum_terms(
    terms: DataFrame, by: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Aggregate terms into each metric's ``<name>_sum`` and ``<name>_count`` per group."""
    exprs_by_suffix = {"sum": "double(units) * pow(2, power)", "count": "count"}
    return terms.groupBy(*by).agg(
        *[
            F.expr(f"sum(IF(figure = '{name}', {expr}, 0)) AS {name}_{suffix}")
            for name in metric_names
            for suffix, expr in exprs_by_suffix.items()
        ]
    )
