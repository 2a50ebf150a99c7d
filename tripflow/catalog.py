"""Discovery of jobs and queries by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tripflow import jobs
from tripflow.plans import (
    archive,
    clustering,
    dashboard,
    landing,
    maps,
    pricing,
    revenue,
    search_delivery,
    topics,
    warehouse,
)
from tripflow.streaming import ingestion, live_clusters, live_totals

QUERY_MODULES = (
    pricing,
    topics,
    landing,
    search_delivery,
    archive,
    warehouse,
    revenue,
    maps,
    dashboard,
    clustering,
    ingestion,
    live_totals,
    live_clusters,
)


def find_functions_by_params(
    modules: Iterable[ModuleType], *leading_params: str
) -> dict[str, Callable]:
    """Return the public functions in ``modules`` whose parameters start with ``leading_params``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[: len(leading_params)]
        == leading_params
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``QUERY_MODULES`` functions that take ``spark`` and ``data_dir``, keyed by name."""
    return find_functions_by_params(QUERY_MODULES, "spark", "data_dir")


def all_jobs() -> dict[str, Callable]:
    """Return the entry points in ``tripflow.jobs``, keyed by name."""
    return find_functions_by_params([jobs], "spark")
