"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridelake.queries import (
    catalog,
    consent,
    incremental,
    landing,
    learning,
    quality,
    reports,
    streams,
    upkeep,
    zones,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            landing,
            zones,
            quality,
            catalog,
            incremental,
            upkeep,
            consent,
            reports,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
