"""Code mappings of feed values and change actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_code(c: Column) -> Column:
    """``Male`` to ``M``, ``Female`` to ``F`` (trailing spaces ignored, case counts), else NULL."""
    g = F.rtrim(c)
    return F.when(g == "Male", "M").when(g == "Female", "F")


def ident_code(ident_type: Column, code: Column) -> Column:
    """NULL for a missing or blank identity type, else the configured code."""
    return F.when(F.trim(ident_type) != "", code)


# Log codes of the change actions: inserts and reactivations are '01',
# updates '02' and soft deletes '03'.
ACTION_CODES = {"insert": "01", "reactivate": "01", "update": "02", "soft_delete": "03"}


def action_code(action: Column) -> Column:
    out = None
    for name, code in ACTION_CODES.items():
        out = F.when(action == name, code) if out is None else out.when(action == name, code)
    return out
