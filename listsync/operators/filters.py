"""Row filters of the feed and the investigations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync.functions.text import contains_any


def filter_bitmask(df: DataFrame, column: str, mask) -> DataFrame:
    """Rows whose bit set shares a bit with ``mask``; a NULL bit set or mask fails."""
    mask_col = mask if isinstance(mask, Column) else F.lit(mask)
    return df.where(F.col(column).bitwiseAND(mask_col) != 0)


def primary_strength_names(feed_names: DataFrame, mask) -> DataFrame:
    """Name rows flagged as primary names (bit 0) whose strength bits meet ``mask``."""
    return filter_bitmask(filter_bitmask(feed_names, "name_bits", 1), "strength_bits", mask)


def filter_live(df: DataFrame, deleted: str = "deleted") -> DataFrame:
    """Rows not flagged deleted (``deleted = 0``); NULL counts as not live."""
    return df.where(F.col(deleted) == 0)


def filter_categories(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose category is exactly one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def exclude_keep_null(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows equal to ``value`` while keeping NULLs."""
    return df.where(~F.col(column).eqNullSafe(value))


def filter_since(df: DataFrame, column: str, start: str) -> DataFrame:
    """Rows at or after ``start`` (a wall-clock timestamp)."""
    return df.where(F.col(column) >= F.lit(start).cast("timestamp_ntz"))


def filter_contains_any(df: DataFrame, column: str, needles, ignore_case: bool = False) -> DataFrame:
    """Rows whose text holds any of ``needles``."""
    return df.where(contains_any(column, needles, ignore_case))
