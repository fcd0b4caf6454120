"""Audit rows of a change frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync.functions.codes import action_code


def change_images(changes: DataFrame) -> DataFrame:
    """One row per change: the new row for an insert, the old row otherwise.

    Columns: ``action``, ``action_cd`` and the image struct ``image``.
    """
    image = F.when(F.col("action") == "insert", F.col("after")).otherwise(F.col("before"))
    return (changes.where(F.col("action").isNotNull())
                   .select("action", action_code(F.col("action")).alias("action_cd"), image.alias("image")))


def log_rows(changes: DataFrame, columns: list[tuple[str, str | Column]]) -> DataFrame:
    """Project change images to log columns: ``(output name, image field or Column)``."""
    images = change_images(changes)
    out = []
    for name, value in columns:
        out.append((F.col("image." + value) if isinstance(value, str) else value).alias(name))
    return images.select(*out)
