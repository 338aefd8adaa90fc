"""All jobs and reports that run on a data folder, by subject."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quotehouse.plans.feed import queries as feed
from quotehouse.plans.loading import queries as loading
from quotehouse.plans.lookups import queries as lookups
from quotehouse.plans.market import queries as market
from quotehouse.plans.models import queries as models
from quotehouse.plans.quality import queries as quality
from quotehouse.plans.steps import queries as steps
from quotehouse.plans.upkeep import queries as upkeep
from quotehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = {
    "loading": loading,
    "upkeep": upkeep,
    "feed": feed,
    "quality": quality,
    "market": market,
    "lookups": lookups,
    "models": models,
    "streaming": streaming,
    "steps": steps,
}


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """The public functions that a module defines itself, by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Every subject's functions of a session and a data folder, by name."""
    return {
        name: query
        for module in QUERY_MODULES.values()
        for name, query in public_functions(module).items()
    }
