"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quire.queries import (
    audits,
    catalogue,
    dump,
    estimates,
    extents,
    extracts,
    files,
    history,
    links,
    lists,
    restoration,
    runs,
    streams,
)

_QUERY_MODULES = (
    runs,
    dump,
    catalogue,
    extracts,
    audits,
    lists,
    links,
    extents,
    history,
    restoration,
    files,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
