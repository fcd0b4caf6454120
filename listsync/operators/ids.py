"""Consecutive ids in a global order, computed without a single-partition step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listsync.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def assign_consecutive_ids(df: DataFrame, order: list[str], base: Column | int, id_col: str,
                           partitions: int | None = None) -> DataFrame:
    """Number the rows ``base + 1, base + 2, ...`` in ascending ``order``.

    Rows are range-partitioned on ``order`` (so a hot key is split across
    tasks like any other range), sorted within partitions, tagged with their
    partition and position, and written once so the numbering is frozen.  The
    per-partition counts are a table with one row per partition, small by
    construction; their running sum gives each partition's offset, which is
    broadcast back.  The result depends only on the order, not on the
    partitioning, provided ``order`` is unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = materialize(tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)), "ids")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (base_col + F.col("_off") + F.col("_pos") + 1).cast("long"))
                  .drop("_mid", "_part", "_pos", "_off"))
