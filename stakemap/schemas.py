"""Column groups, table schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LOCATION_COLUMNS = ("city", "state", "country")
COORDINATE_COLUMNS = ("lat", "lon")
CACHE_COLUMNS = (*LOCATION_COLUMNS, "full_location", *COORDINATE_COLUMNS)
MEASURE_COLUMNS = (
    "currentprice",
    "marketcap",
    "ebitda",
    "revenuegrowth",
    "fulltimeemployees",
    "weight",
)
SUMMARY_COLUMN = "longbusinesssummary"
STATEMENT_KEY = ("portfolio_id", "as_of")

# Columns that an upsert overwrites in a company's row.
ATTRIBUTE_COLUMNS = (
    "longname",
    "sector",
    "industry",
    *LOCATION_COLUMNS,
    *MEASURE_COLUMNS,
)
# Known columns of a holdings file, and the subset required to transform it.
HOLDING_COLUMNS = ("symbol", *ATTRIBUTE_COLUMNS, SUMMARY_COLUMN)
REQUIRED_COLUMNS = ("symbol", "sector", *LOCATION_COLUMNS, *MEASURE_COLUMNS)

# Maps column names to CSV headers. Unlisted columns keep their names.
CSV_HEADERS = {
    **{name: name.capitalize() for name in HOLDING_COLUMNS},
    "marketcapbillions": "MarketcapBillions",
    "weightpercent": "WeightPercent",
}


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


TABLE_SCHEMAS = {
    "holdings": f"row_id bigint, {_string_columns_ddl(*HOLDING_COLUMNS, 'exchange_code')}",
    "holding_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "holding_updates": (
        "update_id bigint, op string, changed_at timestamp, received_at timestamp, "
        + _string_columns_ddl("symbol", *ATTRIBUTE_COLUMNS)
    ),
    "location_cache": f"{_string_columns_ddl(*LOCATION_COLUMNS, 'full_location')}, lat double, lon double",
    "geocode_responses": (
        "response_id bigint, full_location string, requested_at timestamp, "
        "http_status int, body string"
    ),
    "weather_responses": (
        "reading_id bigint, lat double, lon double, requested_at timestamp, "
        "http_status int, body string"
    ),
    "portfolio_positions": (
        "position_id bigint, portfolio_id bigint, as_of date, symbol string, fund_id bigint, "
        "weight string, received_at timestamp"
    ),
    "summary_labels": "row_id bigint, sentiment string",
    "summary_entities": "row_id bigint, entities array<struct<entity_type:string,entity:string>>",
    "place_ids": "place_id bigint, full_location string",
    "place_responses": (
        "response_id bigint, place_id bigint, requested_at timestamp, http_status int, body string"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces in file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column_names(table: DataFrame) -> set[str]:
    """Return the lowercased column names, matching Spark's case-insensitive resolution."""
    return {name.lower() for name in table.columns}


def require_columns(
    table: DataFrame, required: Iterable[str], table_label: str
) -> DataFrame:
    """Return the table unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    present = column_names(table)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_label} lacks the columns: {', '.join(missing)}"
        )
    return table
