"""Discovery of predefined queries. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import queries as analysis
from tillroll.models import queries as models
from tillroll.quality import queries as quality
from tillroll.sources import queries as sources
from tillroll.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (sources, warehouse, quality, analysis, models)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
