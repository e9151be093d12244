"""Parse holdings CSV files delivered as table rows, each with its own header.

Spark's CSV reader applies one header to all files and cannot number records, so the text is parsed
with regular expressions instead. A field that starts with a quote runs to its closing quote, and
any trailing text is appended. All quantifiers are possessive, which keeps matching linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from stakemap.functions.values import marker_to_null, to_number
from stakemap.operators.cleaning import clean
from stakemap.operators.column_types import infer_column_type
from stakemap.schemas import CSV_HEADERS, HOLDING_COLUMNS, REQUIRED_COLUMNS

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RAW_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
# Captures one record without its line terminator or the BOM. An unclosed quote runs to end of file.
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_RAW_FIELD_PATTERN}(?:,{_RAW_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
# Matches one field and its trailing comma. Group 1 is the quoted part, group 2 the unquoted part.
_FIELD_PATTERN = rf'\G(?:"({_QUOTED_CONTENT_PATTERN})"|(?!"))([^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

_UNQUOTE_SQL_TEMPLATE = """replace({quoted}, '""', '"') || {plain}"""


def _extract_field_parts_sql(record_sql: str, group: int) -> str:
    return f"regexp_extract_all({record_sql} || ',', r'{_FIELD_PATTERN}', {group})"


def _with_header(files: DataFrame) -> DataFrame:
    """Return one row per file with its data records and header metadata."""
    column_name_sql = _UNQUOTE_SQL_TEMPLATE.format(quoted="quoted", plain="plain")
    required_headers_sql = ", ".join(
        f"'{CSV_HEADERS[name]}'" for name in REQUIRED_COLUMNS
    )
    lines_sql = rf"filter(regexp_extract_all(csv_text, r'{_RECORD_PATTERN}'), line -> line RLIKE r'[^ \t]')"
    header_sql = (
        f"zip_with({_extract_field_parts_sql('get(lines, 0)', 1)}, {_extract_field_parts_sql('get(lines, 0)', 2)}, "
        f"(quoted, plain) -> {column_name_sql})"
    )
    return (
        files.selectExpr("file_id", f"{lines_sql} AS lines")
        .selectExpr(
            "*",
            f"try_element_at(lines, -1) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS is_cut",
        )
        .selectExpr(
            "*", f"IF(size(lines) > int(is_cut), {header_sql}, array()) AS header"
        )
        .selectExpr(
            "file_id",
            "slice(lines, 2, size(lines)) AS records",
            "IF(is_cut, size(lines) - 1, NULL) AS cut_record_no",
            "header",
            "size(header) AS width",
            f"array_join(array_except(array({required_headers_sql}), header), ',') AS missing_columns",
            *[
                f"int(array_position(header, '{CSV_HEADERS[name]}')) - 1 AS {name}_index"
                for name in HOLDING_COLUMNS
            ],
        )
    )


def _with_fields(files: DataFrame) -> DataFrame:
    """Explode files into records, adding quoted and unquoted field parts and a ``fault`` code."""
    fault_sql = """CASE WHEN place + 1 = cut_record_no THEN 'unclosed_quote'
                    WHEN size(plain) > width THEN 'too_many_fields' END"""
    return (
        files.selectExpr("*", "posexplode_outer(records) AS (place, record)")
        .selectExpr(
            "*",
            f"{_extract_field_parts_sql('record', 1)} AS quoted",
            f"{_extract_field_parts_sql('record', 2)} AS plain",
        )
        .selectExpr("*", f"{fault_sql} AS fault")
    )


def parse_holding_files(files: DataFrame) -> DataFrame:
    """Return one row per data record, or one with a null ``record_no`` for a file without records.

    Each row has the cleaned values, the raw ``record`` and its ``fault`` if it is malformed, an
    ``is_short`` flag, and the file's ``missing_columns``. Cache or persist the result before
    deriving multiple outputs from it.
    """
    value_exprs = [
        _UNQUOTE_SQL_TEMPLATE.format(
            quoted=f"get(quoted, {name}_index)", plain=f"get(plain, {name}_index)"
        )
        + f" AS {name}"
        for name in HOLDING_COLUMNS
    ]
    diagnostics_sql = """named_struct(
        'missing_columns', missing_columns,
        'fault', fault,
        'record', IF(fault IS NULL, NULL, record),
        'is_short', record IS NOT NULL AND fault IS NULL AND size(plain) < width)"""
    records = _with_fields(_with_header(files)).selectExpr(
        "file_id",
        "place + 1L AS record_no",
        *value_exprs,
        f"{diagnostics_sql} AS shape",
    )
    return clean(records).select("file_id", "record_no", *HOLDING_COLUMNS, "shape.*")


def filter_accepted_files(parsed: DataFrame) -> DataFrame:
    """Keep rows from files whose header contains every required column."""
    return parsed.where("missing_columns = ''")


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records as typed holdings."""
    valid_records = parsed.where("record_no IS NOT NULL AND fault IS NULL")
    return valid_records.select("file_id", "record_no", *HOLDING_COLUMNS)


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the raw records that have too many fields or an unclosed quote."""
    return parsed.where("fault IS NOT NULL").select(
        "file_id", "record_no", "fault", "record"
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that lack required columns, with the missing column names."""
    rejected_files = parsed.where("missing_columns != '' AND nvl(record_no, 1) = 1")
    return rejected_files.select("file_id", "missing_columns")


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return per-file record counts and status: ``empty``, ``refused``, ``damaged`` or ``ok``."""
    counts = parsed.groupBy("file_id", "missing_columns").agg(
        count("record_no").alias("num_records"),
        count("fault").alias("bad_records"),
        count_if("is_short").alias("short_records"),
    )
    return counts.selectExpr(
        "file_id",
        "num_records",
        "bad_records",
        "short_records",
        "missing_columns",
        """CASE WHEN num_records = 0 THEN 'empty'
                WHEN missing_columns != '' THEN 'refused'
                WHEN bad_records > 0 THEN 'damaged'
                ELSE 'ok' END AS status""",
    )


def infer_file_column_types(files: DataFrame) -> DataFrame:
    """Infer the type and value range of each column in each file from its valid records."""
    files_with_header = _with_header(files)
    columns = files_with_header.selectExpr(
        "file_id", "posexplode(header) AS (index, column_name)"
    )
    value_sql = _UNQUOTE_SQL_TEMPLATE.format(
        quoted="get(quoted, index)", plain="get(plain, index)"
    )
    column_stats = (
        _with_fields(files_with_header)
        .where("record IS NOT NULL AND fault IS NULL")
        .selectExpr(
            "file_id", "quoted", "plain", "explode(sequence(0, width - 1)) AS index"
        )
        .selectExpr("file_id", "index", f"{value_sql} AS value")
        .withColumn("value", marker_to_null("value"))
        .groupBy("file_id", "index")
        .agg(
            infer_column_type("value").alias("kind"),
            count("value").alias("num_values"),
            F.min(to_number("value")).alias("min_value"),
            F.max(to_number("value")).alias("max_value"),
        )
    )
    return columns.join(column_stats, ["file_id", "index"], "left").selectExpr(
        "file_id",
        "index + 1L AS column_no",
        "column_name",
        "nvl(kind, 'string') AS inferred_type",
        "nvl(num_values, 0) AS num_values",
        *[
            f"IF(kind = 'string', NULL, {bound}) AS {bound}"
            for bound in ("min_value", "max_value")
        ],
    )
