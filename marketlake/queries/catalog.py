"""Registry of the built-in queries, keyed by name."""

import inspect

from marketlake.queries import (
    analytics,
    archive,
    backfills,
    loading,
    provenance,
    quality,
    streams,
    symbols,
)

QUERIES = {
    name: query
    for module in (
        analytics,
        archive,
        backfills,
        loading,
        provenance,
        quality,
        streams,
        symbols,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
