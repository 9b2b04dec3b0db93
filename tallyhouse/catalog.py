"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.gold import queries as gold
from tallyhouse.ingest import queries as ingest
from tallyhouse.learning import queries as learning
from tallyhouse.maintenance import queries as maintenance
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.silver import queries as silver


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans, ingest, silver, gold, quality, maintenance, reports, learning
)
