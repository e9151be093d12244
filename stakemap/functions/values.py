"""Column expressions for null handling, numeric values, string normalization and dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower

# Strings that spreadsheets and pandas use to represent missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches decimals, scientific notation and infinity. A plain cast also accepts 1d, 0x1p3 and NaN.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)

# The characters with the Unicode White_Space property.
_WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def marker_to_null(text: str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Replace strings that exactly match one of the markers with null."""
    markers_sql = ", ".join(map(_sql_string_literal, markers))
    return F.expr(
        f"IF({text} IN ({markers_sql}), NULL, {text})" if markers_sql else text
    )


def to_number(text: str) -> Column:
    """Parse a string as a double, returning null if it is not a valid number."""
    return F.expr(
        f"IF({text} RLIKE {_sql_string_literal(_NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def nan_to_null(expr: str) -> Column:
    """Replace NaN with null, e.g. after summing positive and negative infinity."""
    return F.expr(f"nanvl({expr}, NULL)")


def is_finite(expr: str) -> Column:
    """Check whether the value is neither infinite nor NaN."""
    return F.expr(f"abs({expr}) < double('inf')")


def is_positive_finite(expr: str) -> Column:
    """Check whether the value is finite and greater than zero."""
    return F.expr(f"{expr} > 0 AND {expr} < double('inf')")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two values, returning null if the result is undefined."""
    return nan_to_null(f"try_divide({numerator}, {denominator})")


def total(expr: str) -> Column:
    """Sum the values in a group, returning 0 if there are none and null if the sum is NaN."""
    return nan_to_null(f"coalesce(sum({expr}), 0D)")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(_WHITESPACE))


def fold(text: str) -> Column:
    """Trim and lowercase a string so that case and padding variants compare equal."""
    return lower(strip(text))


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
