"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.queries import (
    abuse,
    audits,
    daily,
    loading,
    measures,
    payouts,
    predictions,
    streams,
    usage,
    weekly,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    daily,
    weekly,
    loading,
    measures,
    payouts,
    audits,
    usage,
    abuse,
    streams,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
