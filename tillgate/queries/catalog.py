"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillgate.queries import (
    cards,
    duplicates,
    estimates,
    files,
    ingestion,
    learning,
    ledger,
    loading,
    merchants,
    quality,
    spend,
    streams,
    summaries,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    files,
    validation,
    summaries,
    loading,
    merchants,
    ledger,
    quality,
    duplicates,
    spend,
    cards,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
