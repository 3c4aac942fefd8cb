"""Look up the built-in queries by name."""

from collections.abc import Callable
from difflib import get_close_matches
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries import (
    baselines,
    corrections,
    effects,
    evaluation,
    ingest,
    preparation,
    profiling,
    quality,
    scoring,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    profiling,
    quality,
    effects,
    steps,
    preparation,
    baselines,
    training,
    evaluation,
    scoring,
    corrections,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    queries = all_queries()
    if name not in queries:
        suggestions = get_close_matches(name, queries) or sorted(queries)
        raise ValueError(
            f"no query is named {name!r}; try one of: {', '.join(suggestions)}"
        )
    return queries[name]
