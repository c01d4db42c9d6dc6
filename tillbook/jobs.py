"""Job registry. A job is a public function in one of these modules that takes a ``spark`` session."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.plans import (
    audits,
    catalog,
    change_sets,
    customers,
    database,
    estimates,
    intake,
    inventory,
    linked,
    loading,
    predictions,
    products,
    profit_shares,
    promotion,
    promotion_previews,
    queue,
    queue_checks,
    revenue,
    upkeep,
)
from tillbook.streaming import monitors, orders, totals

Job = Callable[..., DataFrame]

_MODULES = (
    loading,
    database,
    intake,
    queue,
    queue_checks,
    promotion,
    change_sets,
    promotion_previews,
    linked,
    upkeep,
    audits,
    revenue,
    profit_shares,
    catalog,
    inventory,
    products,
    customers,
    estimates,
    predictions,
    orders,
    totals,
    monitors,
)


def discover_jobs(module: ModuleType) -> list[Job]:
    """Return the public functions defined in a module that have a ``spark`` parameter."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    ]


JOBS: dict[str, Job] = {
    job.__name__: job for module in _MODULES for job in discover_jobs(module)
}
