"""Sort keys that put nulls last in both directions, unlike Spark's default."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, expr


def ascending(*cols: str) -> list[Column]:
    """Return ascending sort keys for the given columns, with nulls last."""
    return [asc_nulls_last(col_name) for col_name in cols]


def descending_with_tiebreakers(metric: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys for the metric descending, then the tiebreaker columns ascending."""
    return [expr(metric).desc_nulls_last(), *ascending(*tiebreakers)]
