"""Registry of built-in queries: every public function of the ``queries`` modules below, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import editlens.models.queries
import editlens.operators.queries
import editlens.plans.queries
import editlens.reports.queries
import editlens.sources.queries
import editlens.streaming.queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    editlens.plans.queries,
    editlens.sources.queries,
    editlens.operators.queries,
    editlens.reports.queries,
    editlens.streaming.queries,
    editlens.models.queries,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
