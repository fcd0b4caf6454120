"""Helpers to compare a Spark job with the DuckDB SQL stating its result."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module

import duckdb

from listsync.sources.tables import SCHEMAS, table_path

PLAN_MODULES = ("plans.feed_details", "plans.main_flow", "plans.ownership_flow", "plans.sync_run", "plans.investigation",
                "plans.list_reports", "plans.feed_reports", "plans.screening_reports", "plans.message_jobs", "streaming.jobs",
                "plans.classifier", "plans.name_matching", "plans.list_history", "plans.party_screening",
                "plans.staging_load")

def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``odd``, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def job(name: str):
    """The (spark, tables_dir) job of query ``name``."""
    for module in PLAN_MODULES:
        mod = import_module(f"listsync.{module}")
        if hasattr(mod, f"{name}_job"):
            return getattr(mod, f"{name}_job")
    raise KeyError(name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark, name: str, folder: str) -> tuple[bool, str]:
    from listsync.plans import reference_sql
    df = job(name)(spark, folder)
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duckdb_rows(reference_sql(name), folder)
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    a, b = canonical(s_rows), canonical(d_rows)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return False, f"rows spark={len(a)} sql={len(b)}; only spark: {only_s}; only sql: {only_d}"
