"""Every ready job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taskscope.jobs import (
    cases, events, exports, history, inbox, inbox_views, inventory, items, outputs, streams, tasks, variables,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (inbox, inbox_views, events, variables, history, tasks, cases, items, inventory, exports, outputs, streams)
_HELPERS = {"load_inbox", "load_feed", "inbox_page_order", "inbox_sql_where", "register_tables"}


def jobs() -> dict[str, Job]:
    """Public ``(spark, data_dir)`` jobs of the job modules, by function name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and getattr(fn, "__annotations__", {}).get("return") in ("DataFrame", DataFrame)):
                found[name] = fn
    return dict(sorted(found.items()))
