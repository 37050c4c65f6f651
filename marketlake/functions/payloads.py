"""Fault-tolerant parsing of JSON bodies and messages, where a bad field does not affect the rest.

Each document is parsed once into a variant and then cast to a declared type. Unlike `from_json`,
this nulls only the entry that does not match the schema, distinguishes an array from a string
that looks like one, and treats keys such as `t` and `T` as distinct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName

OBJECT_SCHEMA = "map<string,string>"
OBJECT_ARRAY_SCHEMA = f"array<{OBJECT_SCHEMA}>"
NESTED_ARRAY_SCHEMA = "array<array<string>>"

_END_SENTINEL = "end of document"

# Skips over strings and plain integers, then captures the next number whose original formatting
# the parser would not preserve.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,\]}])"
)


def parse_document(text: ColumnOrName, numbers_as_text: bool = True) -> Column:
    """Parse JSON text into a variant for use with `document_part`.

    With `numbers_as_text`, unquoted decimals are quoted first, so that 1.50 is read as '1.50' and
    7.0 is not mistaken for an integer. The parser stops after one value and ignores trailing
    content, so the text is wrapped in an array with a sentinel, which is the second element only
    if the text is exactly one value.
    """
    if numbers_as_text:
        text = F.regexp_replace(text, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def document_part(
    document: ColumnOrName, sql_type: str, key: str | None = None
) -> Column:
    """Extract a parsed document, or the value of one of its keys, as `sql_type`.

    Returns null if the JSON was malformed or the value does not match the type.
    """
    is_well_formed = F.try_variant_get(document, "$[1]", "string") == _END_SENTINEL
    return F.when(
        is_well_formed,
        F.try_variant_get(document, f"$[0].{key}" if key else "$[0]", sql_type),
    )
