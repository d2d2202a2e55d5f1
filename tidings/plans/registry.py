"""Registry of all plans, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidings.plans import (
    audits,
    feed,
    loading,
    models,
    network,
    reports,
    shapes,
    tables,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        audits,
        tables,
        upkeep,
        shapes,
        reports,
        network,
        models,
        feed,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
