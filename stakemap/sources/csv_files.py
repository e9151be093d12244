"""Read and write spreadsheet-style CSV with a header, doubled quotes and multiline fields."""

import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by
from pyspark.sql.types import StringType, StructField, StructType

from stakemap.functions.values import NULL_MARKERS
from stakemap.operators.cleaning import replace_null_markers, clean_cache
from stakemap.operators.column_types import with_inferred_types
from stakemap.schemas import CSV_HEADERS, HOLDING_COLUMNS
from stakemap.sources.folders import Folder
from stakemap.sources.scratch import materialize
from stakemap.sources.store import VersionedStore, run_concurrently

# By default, Spark escapes quotes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Each file is read by one task. This is 10 MB of typical holdings, or 600 MB at 30 kB per record.
_RECORDS_PER_FILE = 20_000
_TABLE_NAMES = {header: name for name, header in CSV_HEADERS.items()}


class MalformedCsvError(ValueError):
    """Raised when files do not share a header, or a record has more fields than the header."""


def _normalize_header(raw_names: list[str]) -> list[str]:
    """Strip the header's trailing CR. Like Spark, add an index to a blank or duplicate last name."""
    if not raw_names:
        return []
    names = raw_names[:-1]
    last = raw_names[-1].removesuffix("\r")
    if not last or last.lower() in map(str.lower, names):
        last = f"{last or '_c'}{len(names)}"
    return [*names, last]


class _CsvSource:
    """Two-pass CSV reader that validates the files before reading their values.

    Spark uses one line separator for all input, so records are split on LF and the CR left on an
    unquoted last field is stripped. The validation pass trims trailing whitespace, which makes LF
    and CRLF headers match and identifies the CRs that are inside quotes.
    """

    def __init__(self, spark: SparkSession, path: str, multi_line: bool):
        self._spark, self._path = spark, path
        self._options = _CSV_OPTIONS | (
            {"multiLine": True, "lineSep": "\n"} if multi_line else {}
        )
        self.names = _normalize_header(spark.read.csv(path, **self._options).columns)
        self._fields = [f"field{index}" for index in range(len(self.names))]
        # Spark cannot validate headers that contain padded or auto-numbered names.
        skip_header_check = any(
            name.endswith((f"{i}", " ", "\t")) for i, name in enumerate(self.names)
        )
        if not self.names or skip_header_check and self._headers_differ():
            raise MalformedCsvError(f"The files in {path} do not share one header")
        self._trimmed = self._records(
            ignoreTrailingWhiteSpace=True, enforceSchema=skip_header_check
        )
        id_fields = [
            field
            for field, name in zip(self._fields, self.names)
            if name.lower() == "row_id"
        ]
        malformed_record, self._has_quoted_cr, self.has_row_numbers = (
            self._trimmed.selectExpr(
                f"min(IF(width > {len(self.names)}, left(misfit, 200), NULL))",
                "any(ends_in_cr)",
                (
                    f"count(try_cast({id_fields[0]} AS bigint)) = count(1)"
                    if id_fields
                    else "false"
                ),
            ).first()
        )
        if malformed_record:
            raise MalformedCsvError(
                f"A record in {path} has too many fields: {malformed_record!r}"
            )

    def _headers_differ(self) -> bool:
        options = self._options | {"header": False, "ignoreTrailingWhiteSpace": True}
        schema = ", ".join(f"{field} string" for field in [*self._fields, "surplus"])
        records = self._spark.read.csv(self._path, schema, **options).selectExpr(
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            "struct(*) AS record",
        )
        headers = records.groupBy("file").agg(min_by("record", "place")).drop("file")
        return len(records.inputFiles()) > 1 and headers.distinct().count() > 1

    def _records(self, **options) -> DataFrame:
        """Parse records, adding ``place`` (position), ``width`` (field count) and ``ends_in_cr``."""
        names = [*map(str.rstrip, self.names), "_misfit"]
        schema = StructType([StructField(name, StringType()) for name in names])
        reader = self._spark.read.option("columnPruning", False).options(
            **self._options | options
        )
        records = reader.csv(self._path, schema, columnNameOfCorruptRecord="_misfit")

        def count_commas_sql(expr: str) -> str:
            return f"octet_length({expr}) - octet_length(replace({expr}, ','))"

        fields = f"array({', '.join(self._fields)})"
        embedded_commas = count_commas_sql(f"array_join({fields}, '')")
        field_count = f"nvl2(misfit, 1 + {count_commas_sql('misfit')} - ({embedded_commas}), {len(self.names)})"
        return (
            records.toDF(*self._fields, "misfit")
            .selectExpr(
                "*", "monotonically_increasing_id() AS place", f"{field_count} AS width"
            )
            .selectExpr("*", rf"endswith(get({fields}, width - 1), '\r') AS ends_in_cr")
        )

    def read(self, markers: Iterable[str]) -> DataFrame:
        """Return ``_place`` (position) and the fields as strings, with null markers set to null."""
        records = self._records()
        if self._has_quoted_cr:
            quoted_cr_rows = materialize(
                self._trimmed.where("ends_in_cr").selectExpr("place", "1 AS own")
            )
            records = records.join(quoted_cr_rows, "place", "left")
            records = records.withColumn(
                "ends_in_cr", F.expr("ends_in_cr AND own IS NULL")
            )
        records = records.where(
            r"(ends_in_cr AND width = 1 AND field0 = '\r') IS NOT TRUE"
        )
        value_exprs = [
            f"IF(ends_in_cr AND width = {position}, left({field}, length({field}) - 1), {field})"
            for position, field in enumerate(self._fields, 1)
        ]
        names = [_TABLE_NAMES.get(header, header) for header in self.names]
        return replace_null_markers(
            records.selectExpr("place", *value_exprs).toDF("_place", *names), markers
        )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    markers: Iterable[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a CSV file, or a folder of files sharing a header, as strings with ``markers`` as null.

    Each record may end in LF or CRLF. Missing fields are null, and a record with too many fields
    raises ``MalformedCsvError``. Multiline files are not splittable: supply a large table as many
    files, or disable ``multi_line`` if no field contains a line break.
    """
    return _CsvSource(spark, path, multi_line).read(markers).drop("_place")


def read_holdings_csv(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    markers: Iterable[str] = NULL_MARKERS,
    infer_types: bool = False,
) -> DataFrame:
    """Read holdings with any columns, like ``read_csv``, optionally inferring unknown columns' types.

    Unless every record has an integer ``row_id``, IDs are generated in each file's row order and
    any original ``row_id`` column is kept as ``source_row_id``.
    """
    source = _CsvSource(spark, path, multi_line)
    holdings = source.read(markers)
    if source.has_row_numbers:
        holdings = holdings.withColumn("row_id", col("row_id").try_cast("bigint"))
    else:
        renamed = holdings.withColumnRenamed("row_id", "source_row_id")
        holdings = renamed.selectExpr("_place + 1 AS row_id", "*")
    holdings = holdings.drop("_place")
    extra_columns = [
        name
        for name in holdings.columns
        if name.lower() not in ("row_id", *HOLDING_COLUMNS)
    ]
    return with_inferred_types(holdings, extra_columns) if infer_types else holdings


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and clean a location cache that was stored or edited as CSV."""
    return clean_cache(read_csv(spark, path))


def write_csv(table: DataFrame, path: str) -> None:
    """Write the table to a new folder of CSV files, each with a header and a capped record count."""
    renamed = table.toDF(*[CSV_HEADERS.get(name, name) for name in table.columns])
    writer = renamed.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    # Quote single-column output: an unquoted null would be a blank line, which readers skip.
    writer.csv(path, quoteAll=len(table.columns) == 1, **_CSV_OPTIONS)


def replace_csv(tables: DataFrame | Mapping[str, DataFrame], path: str) -> None:
    """Publish a table, or a folder of named tables, as CSV at a fixed path for external tools.

    All files are written to a sibling staging folder and moved into place with one rename, so
    readers never see partial output. Previous output is kept as ``<path>.replaced-<time>``.
    """
    tables = {"": tables} if isinstance(tables, DataFrame) else tables
    spark = next(iter(tables.values())).sparkSession
    parent, slash, name = path.rstrip("/").rpartition("/")
    parent, staging_dir = parent + slash or "./", f"{name}.new-{uuid.uuid4().hex}"
    writes = [
        partial(write_csv, df, f"{parent}{staging_dir}/{table_name}")
        for table_name, df in tables.items()
    ]
    run_concurrently(spark, writes)
    for table_name in tables:
        Folder(spark, f"{parent}{staging_dir}/{table_name}").disown_checksums()
    Folder(spark, parent).swap_in(staging_dir, name)


def export_csv(table: DataFrame, folder: str) -> str:
    """Publish the table as a CSV version that supersedes the previous export, and return its path."""
    version = VersionedStore(table.sparkSession, folder).draft()
    write_csv(table, version.path)
    return version.commit().path
