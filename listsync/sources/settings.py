"""Run settings: the alt-strength bit mask and the 'other identification' code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync import config


def run_settings(sys_params: DataFrame) -> DataFrame:
    """Exactly one row: ``alt_mask int`` and ``other_ident_code string``.

    A global aggregate always yields one row, so a missing setting gives NULL
    rather than no row.  Several matching rows resolve to the greatest value.
    """
    is_mask = (F.col("module") == config.MASK_MODULE) & (F.col("ctrl_key") == config.MASK_KEY)
    is_code = (F.col("module") == config.IDENT_MODULE) & (F.col("ctrl_key") == config.IDENT_KEY)
    return sys_params.agg(
        F.max(F.when(is_mask, F.col("ctrl_val").try_cast("int"))).alias("alt_mask"),
        F.max(F.when(is_code, F.col("ctrl_val"))).alias("other_ident_code"),
    )


def setting(settings: DataFrame, name: str) -> Column:
    """One setting as a scalar-subquery column, evaluated once per query.

    The settings frame has one row by construction, so this needs neither a
    join nor a broadcast of anything that grows with the data.
    """
    return settings.select(name).scalar()
