"""Per-key aggregates.  All are combinable, so Spark pre-aggregates before
the shuffle and a hot key costs one partial row per input partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsync.functions.text import trim_key


def latest_per_key(df: DataFrame, name: str = "name", date: str = "updated_date",
                   key: str = "entity_id", count_rows: bool = False) -> DataFrame:
    """One row per (key, trimmed name) with the greatest date text.

    Names are compared with trailing spaces removed.  ``count_rows`` adds the
    number of input rows of each group.
    """
    aggs = [F.max(date).alias(date)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return (df.where(F.col(name).isNotNull())
              .withColumn(name, trim_key(name))
              .groupBy(key, name).agg(*aggs))


def first_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """The whole row with the least ``order`` per ``key``; its NULLs are not filled.

    Written as ``min_by`` over a struct instead of a ranking window: it is an
    aggregate, so each map task keeps only its current best row per key.
    """
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([order, *columns])])
    return (df.groupBy(key).agg(F.min_by(payload, F.col(order)).alias("_first"))
              .select(key, "_first.*"))


def concat_per_key(df: DataFrame, key: str, column: str, sep: str = ";") -> DataFrame:
    """Non-NULL values of each key joined by ``sep`` in ascending code-point order.

    Repeats and empty strings are kept; a key whose values are all NULL gives NULL.
    """
    return df.groupBy(key).agg(
        F.expr(f"listagg(`{column}`, '{sep}') WITHIN GROUP (ORDER BY `{column}`)").alias(column),
        F.count(F.col(column)).alias("refs"),
    )


def joined_reference_length(df: DataFrame, key: str, column: str, sep: str = ";") -> DataFrame:
    """Length of the joined text per key, without building the text.

    The joined text's length is the sum of the value lengths plus one
    separator between values, minus trailing spaces of the last value in
    order.  Computing it this way keeps a key with very many references from
    building a huge string only to measure it.
    """
    values = df.where(F.col(column).isNotNull())
    per_key = values.groupBy(key).agg(
        (F.sum(F.length(column)) + F.count(F.lit(1)) - 1).alias("_raw"),
        F.max(F.col(column)).alias("_last"),
        F.count(F.lit(1)).alias("refs"),
    )
    # Trailing spaces of the whole text are those of its last value, unless
    # that value is all spaces; then the separator stops the trim.
    last_pad = F.length("_last") - F.length(F.rtrim("_last"))
    return per_key.select(key, (F.col("_raw") - last_pad).alias("joined_length"), "refs")
