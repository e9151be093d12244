"""Ranking and other order-dependent calculations that tolerate data skew.

A window sends a whole group to one task, and one sector, country or symbol can hold a third of
all rows. These functions either reduce each group before the shuffle, or range-partition the rows
into evenly sized slices that exchange only their subtotals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from stakemap.functions.values import nan_to_null
from stakemap.operators.joins import null_safe_join
from stakemap.schemas import quoted
from stakemap.sources.scratch import materialize

# Up to this rank, Spark applies a partial top-n in each task before the shuffle.
_PARTIAL_TOP_LIMIT = 1000

# Window frames covering all preceding rows and the entire partition, respectively.
_WINDOW_FRAMES = (
    (Window.unboundedPreceding, -1),
    (Window.unboundedPreceding, Window.unboundedFollowing),
)


def first_by(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's row with the smallest ``order_by`` values, using partial aggregation."""
    return _select_row_per_group(df, by, order_by, min_by)


def last_by(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's row with the largest ``order_by`` values, using partial aggregation."""
    return _select_row_per_group(df, by, order_by, max_by)


def _select_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    row_struct = F.expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in by)})"
    )
    return (
        df.groupBy(*by)
        .agg(agg_func(row_struct, struct(*order_by)).alias("_row"))
        .select(*by, "_row.*")
    )


def window_row_number(order_by: Sequence[Column], by: Sequence[str] = ()) -> Column:
    """Return a row number over a plain window, for groups known to be small, such as sectors."""
    return (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first ``n`` rows (all rows if ``None``), numbered in ``rank_no``."""
    if n is None:
        return number_rows(df, order_by, by)
    if n > _PARTIAL_TOP_LIMIT:
        return number_rows(df, order_by, by).where(col("rank_no") <= n)
    if not by:
        return (
            df.orderBy(*order_by)
            .limit(n)
            .withColumn("rank_no", window_row_number(order_by))
        )
    # The optimiser only detects a top-n from a filter on the uncast row number, so cast last.
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_df = df.withColumn("rank_no", row_number).where(col("rank_no") <= n)
    return top_df.withColumn("rank_no", col("rank_no").cast("bigint"))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Number each group's rows from 1 without gaps."""
    counted_df = SortedGroups.sort(df, order_by, by).with_sums(_rows=lit(1)).rows()
    return counted_df.select(
        *map(quoted, df.columns), (col("_rows_before") + 1).alias(name)
    )


def compute_exact_medians(
    df: DataFrame, by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute each group's exact median, averaging the middle two values for an even count.

    Groups with only nulls are omitted. Spark's built-in ``median`` is avoided because it holds all
    distinct values of a group in one task's memory.
    """
    counts_df = df.groupBy(*by, value.alias("value")).count().where("value IS NOT NULL")
    cumulative_df = (
        SortedGroups.sort(counts_df, [col("value")], by)
        .with_sums(n=col("count"))
        .rows()
    )
    middle_df = cumulative_df.where(
        "2 * n_before <= n_total AND n_total <= 2 * (n_before + count)"
    )
    return middle_df.groupBy(*by).agg(nan_to_null("avg(value)").alias(name))


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted within their groups and split into evenly sized range partitions (slices).

    Windows are partitioned by slice and group. Each partition boundary splits at most one group,
    so each slice exchanges at most two rows, regardless of the number of rows and groups.
    """

    sliced: DataFrame
    by: Sequence[str]
    num_slices: int
    is_divided: Column
    is_partitioned: bool = False

    @classmethod
    def sort(
        cls, df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
    ) -> "SortedGroups":
        """Range-partition and sort rows. Avoid ties in ``order_by``, as tied rows share a slice."""
        sort_keys = [*by, *order_by]
        # Range boundaries are sampled, so materialize the result to keep them stable across reads.
        sliced_df = materialize(
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _place",
            )
        )
        return cls(sliced_df, by, *_find_partition_boundaries(sliced_df, by))

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal ones."""
        return self.sliced.drop("_slice", "_place")

    def where(self, condition: Column | str) -> "SortedGroups":
        """Filter the rows, preserving their order and slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_sums(self, **values: Column) -> "SortedGroups":
        """Add group sums over preceding rows (``<name>_before``) and all rows (``<name>_total``)."""
        preceding_slices, all_slices = (
            self._across().rowsBetween(*frame) for frame in _WINDOW_FRAMES
        )
        preceding_rows, all_rows = (
            self._within().rowsBetween(*frame) for frame in _WINDOW_FRAMES
        )
        slice_aggs = {}
        cross_slice_cols = {}
        output_cols = {}
        for name, value in values.items():
            subtotal_col = f"_own_{name}"
            offset_col = f"_earlier_{name}"
            total_col = f"_whole_{name}"
            slice_aggs[subtotal_col] = sum_expr = F.sum(value)
            cross_slice_cols[offset_col] = F.sum(subtotal_col).over(preceding_slices)
            cross_slice_cols[total_col] = F.sum(subtotal_col).over(all_slices)
            prefix_sum = zeroifnull(offset_col) + zeroifnull(
                sum_expr.over(preceding_rows)
            )
            output_cols[f"{name}_before"] = prefix_sum
            output_cols[f"{name}_total"] = coalesce(total_col, sum_expr.over(all_rows))
        return self._extend(slice_aggs, cross_slice_cols, output_cols)

    def with_previous(self, name: str, value: Column) -> "SortedGroups":
        """Add the previous row's value (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> "SortedGroups":
        """Add the next row's value (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, lead, min_by)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_func: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> "SortedGroups":
        # Wrap in a struct to distinguish a null value from a missing neighbour in this slice.
        value_struct = struct(value.alias("value"))
        return self._extend(
            {"_edge": boundary_agg(value_struct, "_place")},
            {"_beyond": offset_func("_edge").over(self._across())},
            {
                name: coalesce(
                    offset_func(value_struct).over(self._within()), "_beyond"
                )["value"]
            },
        )

    def _extend(
        self,
        slice_aggs: dict[str, Column],
        cross_slice_cols: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> "SortedGroups":
        """Add output columns that depend on aggregates from the group's other slices."""
        join_keys = ["_slice", *self.by]
        cross_slice_df = (
            self.sliced.where(self.is_divided)
            .groupBy(*join_keys)
            .agg(*[expr.alias(name) for name, expr in slice_aggs.items()])
            # Without a shuffle here, a single task would run the upstream windows of every slice.
            .repartition(1)
            .select(
                *join_keys,
                *[expr.alias(name) for name, expr in cross_slice_cols.items()],
            )
        )
        df = self.sliced
        if self.num_slices > 1 and not self.is_partitioned:
            # Use one task per slice; the window's hash partitioning would give some tasks several.
            df = df.repartitionById(self.num_slices, "_slice")
        joined_df = null_safe_join(df, broadcast(cross_slice_df), join_keys, "left")
        return replace(
            self,
            sliced=joined_df.withColumns(output_cols).drop(*cross_slice_cols),
            is_partitioned=True,
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.by).orderBy("_place")

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy("_slice")


def _find_partition_boundaries(
    sliced_df: DataFrame, by: Sequence[str]
) -> tuple[int, Column]:
    """Return the slice count and a predicate matching groups that span a partition boundary."""
    if len(sliced_df.inputFiles()) < 2:
        return 1, lit(False)
    group_hash = f"xxhash64({', '.join(['0', *by])})"
    first_group, last_group = (
        F.expr(f"{agg_name}_by({group_hash}, _place)") for agg_name in ("min", "max")
    )
    boundaries = sorted(
        sliced_df.groupBy("_slice")
        .agg(first_group.alias("first"), last_group.alias("last"))
        .collect()
    )
    spanning_groups = {a.last for a, b in pairwise(boundaries) if a.last == b.first}
    spans_boundary = F.expr(
        f"{group_hash} IN ({', '.join(map(str, spanning_groups))})"
        if spanning_groups
        else "false"
    )
    return boundaries[-1]["_slice"] + 1, spans_boundary
