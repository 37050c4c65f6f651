"""Small building blocks for column expressions."""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def lookup(mapping: Mapping[str, str | int], key: ColumnOrName) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    return _constant_map(*mapping.items())[as_column(key)]


@lru_cache
def _constant_map(*entries: tuple[str, str | int]) -> Column:
    """Build a map literal. Cached because each literal costs several JVM calls."""
    return F.create_map(*(F.lit(item) for entry in entries for item in entry))


def prevent_pushdown(value: Column) -> Column:
    """Wrap `value` so that predicate pushdown cannot inline it into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a document for every field the filter tests. It does not inline generators.
    """
    return F.explode(F.array(value))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)
