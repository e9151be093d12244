"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from stakemap.sources.scratch import estimate_size_bytes

# About 12 MB of shuffle data for typical holdings rows.
_ROWS_PER_SALT_BUCKET = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality, keeping the left join keys.

    A plain join would drop every city with a null state. Null-safe keys also preserve skew join
    handling: AQE only splits a join when both sides read directly from a shuffle, and these keys
    never reuse the partitioning of an adjacent aggregation.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_hash: Column
) -> DataFrame:
    """Run a left ``null_safe_join``, salting skewed keys to spread their rows across tasks.

    AQE only splits a partition that is both large and several times the median size. This function
    counts the left keys up front, so ``left`` must return the same rows when evaluated twice.
    Skewed keys are salted by ``row_hash``, and their right rows are replicated to each salt bucket.
    There is at most one skewed key per full bucket of rows, so the list of them is broadcast.
    """
    is_broadcast = (
        estimate_size_bytes(right)
        <= left.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    if is_broadcast or left.isStreaming:
        return null_safe_join(left, right, keys, "left")

    bucket_counts = left.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_SALT_BUCKET).alias("_slices")
    )
    skewed_keys = broadcast(bucket_counts.where("_slices > 1"))
    num_buckets = expr("nvl(_slices, 1)")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, skewed_keys, keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    salted_left = add_salt(left, pmod(row_hash, num_buckets))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_buckets - 1)))
    return null_safe_join(
        salted_left, replicated_right, [*keys, "_slice"], "left"
    ).drop("_slice")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create one row of constants, to union with a result that must always include them."""
    return spark.range(0, 1, numPartitions=1).select(*columns)
