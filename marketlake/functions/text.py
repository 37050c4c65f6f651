"""Strict parsing of text fields.

Spark's built-in casts are too lenient for market data: they accept ' 1 ', '1d' and 'NaN' as numbers.
These functions return null for anything but a plain literal, whether or not ANSI mode is on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, as_column, blank_to_null

INTEGER_PATTERN = r"-?[0-9]{1,18}"

# Only checks the character set. The cast rejects malformed sequences faster than a regex would.
_NUMBER_PATTERN = r"[0-9.eE+-]+"

_LITERAL_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
}


def parse_as(text: ColumnOrName, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null if it is not a valid literal of that type."""
    text = as_column(text)
    value = text.try_cast(sql_type)
    pattern = _LITERAL_PATTERNS.get(sql_type.partition("(")[0])
    return F.when(text.rlike(rf"^{pattern}\z"), value) if pattern else value


def as_integer(text: ColumnOrName) -> Column:
    """Parse `text` as a bigint; null unless it is 1 to 18 digits with an optional minus sign."""
    return parse_as(text, "bigint")


def as_number(text: ColumnOrName) -> Column:
    """Parse `text` as a double; null unless it is a decimal literal with an optional exponent."""
    return parse_as(text, "double")


def parse_flag(text: ColumnOrName) -> Column:
    """Parse 'true' as 1 and 'false' as 0 (case-insensitive), and any other text as an integer."""
    text = as_column(text)
    return (
        F.when(text.rlike(r"(?i)^true\z"), 1)
        .when(text.rlike(r"(?i)^false\z"), 0)
        .otherwise(as_integer(text))
    )


def normalize_symbol(text: ColumnOrName) -> Column:
    """Trim a symbol name and convert it to upper case."""
    return F.upper(F.trim(text))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if it is missing or empty."""
    return blank_to_null(F.regexp_extract(text, pattern, 1))
