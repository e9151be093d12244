"""A table stored as numbered shards, each an ordered list of Parquet files.

The file list is kept on the driver, like Spark's own file index. Only executors read rows.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FILE_SCHEMA = "shard int, file string, rows bigint, bytes bigint"
_MAX_BROADCAST_FILES = 1_000_000


class ShardFile(NamedTuple):
    """A manifest entry: a file's shard id, URI, row count and total row size."""

    shard: int
    file: str
    rows: int
    bytes: int


def row_size(text_col: str = "text") -> Column:
    """Return a row's size: the UTF-8 byte length of its text (0 if null) plus a terminator byte."""
    return coalesce(octet_length(text_col), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class Shards:
    """A manifest of the files in each shard. Files without rows are omitted."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> "Shards":
        """Create one shard per file of an unpartitioned Parquet table, ordered by file name."""
        table = spark.read.parquet(path)
        sizes = collect_file_sizes(_with_source_positions(table))
        files = [
            ShardFile(shard, file, *sizes[file])
            for shard, file in enumerate(sorted(sizes))
        ]
        return cls(spark, table.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load shards from the manifest in ``folder``."""
        manifest = (
            spark.read.parquet(f"{folder}/manifest").orderBy("file_no").drop("file_no")
        )
        schema = spark.read.parquet(f"{folder}/schema").schema
        return cls(spark, schema, [ShardFile(*row) for row in manifest.collect()])

    def save(self, folder: str) -> None:
        """Write the schema and manifest. Data files are referenced in place."""
        self.scan([]).select("row.*").write.parquet(f"{folder}/schema")
        entries = [(file_no, *file) for file_no, file in enumerate(self.files)]
        manifest = _create_local_df(
            self.spark, entries, f"file_no bigint, {_FILE_SCHEMA}"
        )
        manifest.coalesce(1).write.parquet(f"{folder}/manifest")

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        totals = Counter()
        for file in self.files:
            totals[file.shard] += file.bytes
        return dict(totals)

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and zero-based ``slot``.

        A slot is the row's offset within its shard's files, so computing it needs no shuffle.
        Existing columns with either name are replaced in the result but unchanged in the files.
        """
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.file, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offset_lookup = create_file_lookup(
            self.spark, file_offsets, "file string, shard int, first_slot bigint"
        )
        data_cols = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        return (
            self.scan(file.file for file in self.files)
            .join(offset_lookup, "file")
            .select(
                *(col("row")[name].alias(name) for name in data_cols),
                "shard",
                expr("first_slot + row_no AS slot"),
            )
        )

    def scan(self, files: Iterable[str]) -> DataFrame:
        """Read files as a ``row`` struct with its source ``file``, input ``split`` and ``row_no``."""
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
        return _with_source_positions(
            self.spark.read.schema(self.schema).parquet(*paths)
        )

    def scan_folder(self, folder: str) -> DataFrame:
        """Read all files under ``folder`` recursively, with the same columns as ``scan``."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return _with_source_positions(reader.parquet(folder))


def collect_file_sizes(scan_df: DataFrame) -> dict[str, tuple[int, int]]:
    """Collect the row count and total row size of each scanned file."""
    totals = scan_df.groupBy("file").agg(count("*"), F.sum(row_size("row.text")))
    return {file: (row_count, size) for file, row_count, size in totals.collect()}


def create_file_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a lookup table of file metadata, with a broadcast hint if it is small enough."""
    table = _create_local_df(spark, rows, schema)
    return broadcast(table) if len(rows) <= _MAX_BROADCAST_FILES else table


def _create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _with_source_positions(table: DataFrame) -> DataFrame:
    metadata = table.metadataColumn("_metadata")
    return table.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["file_block_start"].alias("split"),
        metadata["row_index"].alias("row_no"),
    )
