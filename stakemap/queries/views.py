"""Shared SQL expressions and views for the queries, in the DuckDB dialect."""

import re

from stakemap.functions.values import NULL_MARKERS
from stakemap.schemas import (
    ATTRIBUTE_COLUMNS,
    HOLDING_COLUMNS,
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
)

LOCATION_COLUMNS_SQL = ", ".join(LOCATION_COLUMNS)
ATTRIBUTE_COLUMNS_SQL = ", ".join(ATTRIBUTE_COLUMNS)
LABEL = "concat(city, ', ', state, ', ', country)"
VALID_COORDINATES_SQL = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
MARKETCAP_ORDER_SQL = f"total_marketcap DESC, {LOCATION_COLUMNS_SQL}"


def text(column: str) -> str:
    """Return SQL that replaces null markers in a string column with null."""
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END"


def number(column: str) -> str:
    """Return SQL that casts a string column to double, yielding null if it cannot be parsed."""
    pattern = r"(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[\s\v]*"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS DOUBLE) END"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def words(column: str) -> str:
    """Return SQL that tokenizes a string column into a list of lowercase words."""
    return rf"[lower(w) FOR w IN regexp_extract_all({column}, '[\pL\p{{Nd}}]+')]"


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def total(expr: str) -> str:
    """Return SQL for a sum that defaults to 0 when there are no non-null values."""
    return nan_to_null_sql(f"coalesce(sum({expr}), 0)")


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the result is undefined."""
    return nan_to_null_sql(f"({numerator}) / nullif({denominator}, 0)")


def same_location_sql(left: str, right: str) -> str:
    """Return a null-safe join condition on the location columns of two tables."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in LOCATION_COLUMNS
    )


def distance_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometers."""
    return f"""2 * 6371 * asin(sqrt(least(1, abs(sin(radians({lat_a} - {lat_b}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * sin(radians({lon_a} - {lon_b}) / 2) ** 2))))"""


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def json_number_sql(path: str) -> str:
    """Return SQL that extracts the number at a JSON path from the ``reply`` column."""
    is_number = f"json_type(reply, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(reply ->> '{path}' AS DOUBLE) END"


def _clean_columns_sql(*columns: str) -> str:
    exprs = {
        name: number(name) if name in MEASURE_COLUMNS else text(name)
        for name in columns
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


LOOKUP_LABEL_SQL = trim_sql(LABEL)
ALLOCATION_METRICS_SQL = (
    f"{total('marketcap')} AS total_marketcap, {total('weight')} AS total_weight, "
    "count(symbol) AS num_companies"
)
SECTOR_METRICS_SQL = (
    f"{total('weight')} AS total_weight, {nan_to_null_sql('avg(revenuegrowth)')} AS avg_revenue_growth, "
    f"{nan_to_null_sql('avg(marketcap / 1e9)')} AS avg_marketcap_bil, count(symbol) AS num_companies"
)
RESPONSE_SQL = (
    r"CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{')"
    " THEN body END AS reply"
)

# Listed in dependency order: each view may reference earlier ones.
_VIEWS = {
    "typed": f"SELECT row_id, {_clean_columns_sql(*HOLDING_COLUMNS, 'exchange_code')} FROM holdings",
    "blanked": "SELECT row_id, {} FROM holdings".format(
        ", ".join(
            f"{text(name)} AS {name}" for name in (*HOLDING_COLUMNS, "exchange_code")
        )
    ),
    "first_rows": """
        SELECT * FROM typed WHERE symbol IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol)""",
    "cache": f"""
        SELECT {_clean_columns_sql(*LOCATION_COLUMNS, "full_location")},
               {nan_to_null_sql("lat")} AS lat, {nan_to_null_sql("lon")} AS lon
        FROM location_cache""",
    "points": f"""
        SELECT {LOCATION_COLUMNS_SQL}, lat, lon FROM cache WHERE {VALID_COORDINATES_SQL}
        QUALIFY row_number() OVER (PARTITION BY {LOCATION_COLUMNS_SQL} ORDER BY lat, lon) = 1""",
    "enriched": f"""
        SELECT h.*, marketcap / 1e9 AS marketcapbillions, weight * 100 AS weightpercent,
               full_location, lat, lon
        FROM typed h LEFT JOIN cache c ON {same_location_sql("h", "c")}""",
    "markers": f"""
        SELECT {LOCATION_COLUMNS_SQL}, lat, lon, {ALLOCATION_METRICS_SQL} FROM enriched
        WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL""",
    "ranked_cities": f"""
        SELECT *, row_number() OVER (ORDER BY {MARKETCAP_ORDER_SQL}) AS rank_no,
               {LOOKUP_LABEL_SQL} AS full_location
        FROM (SELECT {LOCATION_COLUMNS_SQL}, {total("marketcap")} AS total_marketcap
              FROM typed WHERE marketcap IS NOT NULL GROUP BY ALL)""",
    "uncached": f"""
        SELECT * FROM (SELECT DISTINCT {LOCATION_COLUMNS_SQL}, {LOOKUP_LABEL_SQL} AS full_location FROM typed)
        ANTI JOIN cache USING (full_location)""",
    "outcomes": f"""
        SELECT response_id, full_location, {to_utc_sql("requested_at")} AS requested_at,
               CASE WHEN reply IS NULL THEN 'error'
                    WHEN coalesce((reply -> '$.results')::VARCHAR, 'null') IN ('null', '[]')
                         THEN 'no_result'
                    WHEN x IS NOT NULL AND y IS NOT NULL THEN 'ok'
                    ELSE 'error' END AS outcome,
               CASE WHEN outcome = 'ok' THEN y END AS lat,
               CASE WHEN outcome = 'ok' THEN x END AS lon
        FROM (SELECT *, {json_number_sql("$.results[0].geometry.location.lat")} AS y,
                        {json_number_sql("$.results[0].geometry.location.lng")} AS x
              FROM (SELECT *, {RESPONSE_SQL} FROM geocode_responses))""",
    "answers": """
        SELECT full_location, outcome, lat, lon FROM outcomes QUALIFY row_number() OVER (
            PARTITION BY full_location ORDER BY requested_at DESC, response_id DESC) = 1""",
    "lookups": """
        SELECT *, count(*) FILTER (status IN ('ok', 'no_result')) OVER (
                      ORDER BY rank_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spent
        FROM (SELECT r.*, lat, lon,
                     CASE WHEN r.full_location IN (SELECT full_location FROM cache) THEN 'cached'
                          ELSE coalesce(outcome, 'no_result') END AS status
              FROM ranked_cities r LEFT JOIN answers USING (full_location))""",
    "valid_updates": f"""
        SELECT DISTINCT * FROM (
            SELECT update_id, op, {to_utc_sql("changed_at")} AS changed_at,
                   {to_utc_sql("received_at")} AS received_at, {_clean_columns_sql("symbol", *ATTRIBUTE_COLUMNS)}
            FROM holding_updates)
        WHERE symbol IS NOT NULL AND op IN ('upsert', 'delete')""",
    "timeline": """
        SELECT *, 'upsert' AS op FROM first_rows UNION ALL BY NAME SELECT * FROM valid_updates""",
    "current_rows": f"""
        SELECT symbol, {ATTRIBUTE_COLUMNS_SQL}, update_id, changed_at FROM timeline
        QUALIFY op = 'upsert' AND row_number() OVER (
            PARTITION BY symbol ORDER BY changed_at DESC, update_id DESC) = 1""",
    "positions": f"""
        SELECT DISTINCT position_id, portfolio_id, as_of, fund_id, {_clean_columns_sql("symbol", "weight")}
        FROM portfolio_positions""",
    "latest_dates": "SELECT portfolio_id, max(as_of) AS as_of FROM positions GROUP BY ALL",
    "shares": """
        SELECT portfolio_id, as_of, symbol,
               held / sum(held) OVER (PARTITION BY portfolio_id, as_of) AS share
        FROM (SELECT portfolio_id, as_of, symbol, sum(weight) AS held
              FROM positions WHERE symbol IS NOT NULL GROUP BY ALL)
        WHERE held > 0 AND isfinite(held)""",
}


def build_query_sql(select_sql: str, **extra_ctes: str) -> str:
    """Build a query from the shared views it depends on, ``extra_ctes`` and the final SELECT."""
    ctes = list(extra_ctes.items())
    for name, body in reversed(_VIEWS.items()):
        queries = (select_sql, *(sql for _, sql in ctes))
        if any(re.search(rf"(FROM|JOIN) {name}\b", sql) for sql in queries):
            ctes.insert(0, (name, body))
    return (
        "WITH RECURSIVE "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes)
        + select_sql
    )
