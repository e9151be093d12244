"""Filter a DataFrame while preserving its passthrough columns."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def filter_rows(
    table: DataFrame,
    input_cols: Collection[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_fn`` and return the remaining rows with exactly the original columns.

    Columns outside ``input_cols`` are temporarily renamed, so they cannot collide with columns
    that ``filter_fn`` adds.
    """
    aliases = [
        name if name in input_cols else f"_passed_{index}"
        for index, name in enumerate(table.columns)
    ]
    return filter_fn(table.toDF(*aliases)).select(*aliases).toDF(*table.columns)
