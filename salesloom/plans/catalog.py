"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from salesloom.plans import (
    attribution,
    coverage,
    hierarchy,
    master_data,
    performance,
    predictions,
    reports,
    stock,
    streams,
    targets,
    trade,
    uploads,
)

QUERY_MODULES = (
    attribution,
    coverage,
    hierarchy,
    master_data,
    performance,
    predictions,
    reports,
    stock,
    streams,
    targets,
    trade,
    uploads,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the modules, keyed by name. Imported functions are excluded."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(*QUERY_MODULES)
