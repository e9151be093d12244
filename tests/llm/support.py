"""Synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba che dor en fi gal hu ist jo ka lum mer no ost pa qui ren sa tor ul".split()
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema, which may include nested types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(table: DataFrame, *names: str) -> DataFrame:
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return table.select("*", *(lit(name).alias(name) for name in (*names, "a.b c")))


def collect_by_key(table: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(table)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def generate_word() -> str:
        return "".join(
            rng.choices(_SYLLABLES, range(20, 0, -1), k=rng.choice([1, 1, 2, 3]))
        )

    lengths = [9] * (num_words // 9) + [num_words % 9]
    return " ".join(
        f"{' '.join(generate_word() for _ in range(n)).capitalize()}."
        for n in lengths
        if n
    )


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()
