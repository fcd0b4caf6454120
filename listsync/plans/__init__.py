"""The jobs: syncs, investigations and reports built from the operators."""

from __future__ import annotations

from importlib import import_module

# Modules holding DuckDB SQL that states what a job returns, as constants
# named ``<JOB>_SQL``.  The tests run them over the same tables.
_SQL_MODULES = ("listsync.plans.feed_sql", "listsync.plans.sync_sql", "listsync.plans.screening_sql",
                "listsync.plans.history_sql")


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns; KeyError if it has none."""
    attr = f"{name.upper()}_SQL"
    for module in _SQL_MODULES:
        mod = import_module(module)
        if hasattr(mod, attr):
            return getattr(mod, attr)
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    names = []
    for module in _SQL_MODULES:
        names += [a[:-4].lower() for a in vars(import_module(module)) if a.endswith("_SQL") and a.isupper()]
    return names
