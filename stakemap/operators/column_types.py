"""Type inference for string columns, based on all of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, when

from stakemap.functions.values import to_number
from stakemap.schemas import quoted


def infer_column_type(column: str) -> Column:
    """Return an aggregate that infers ``bigint``, ``double``, ``boolean`` or ``string``.

    ``bigint`` requires no nulls. An all-null column is ``double``, and an empty one is ``string``.
    """
    value = col(column)
    is_integer = (
        value.rlike(r"\A\s*+[+-]?\d++\s*+\z") & value.try_cast("bigint").isNotNull()
    )
    return (
        when(every(is_integer), "bigint")
        .when(every(value.isNull() | to_number(column).isNotNull()), "double")
        .when(every(value.isNull() | value.rlike(r"\A(?i:true|false)\z")), "boolean")
        .otherwise("string")
    )


def with_inferred_types(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to their inferred types. Null markers must already be null."""
    if not columns:
        return table
    dtypes = table.select(
        *[infer_column_type(quoted(name)) for name in columns]
    ).first()

    def cast_column(column: str, dtype: str) -> Column:
        return to_number(column) if dtype == "double" else col(column).try_cast(dtype)

    return table.withColumns(
        {name: cast_column(quoted(name), dtype) for name, dtype in zip(columns, dtypes)}
    )
