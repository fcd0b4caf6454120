"""Versioned list store: new list versions and change logs per run id.

Layout under ``root``::

    <table>/run_id=<run>/attempt=<attempt>/...   parquet, one folder per attempt
    _published/                                  json rows (run_id, attempt, published_at)

Every attempt of a run writes into its own new folder, so nothing is ever
overwritten or deleted.  A run becomes visible only when its row is appended
to ``_published`` after all of its tables are written; readers look at
published attempts only, so they never see half a run, and a restarted run
simply writes a new attempt and publishes that one.  One writer per store is
assumed, as for any list that numbers its own rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync.session import literal_rows

PUBLISHED = "_published"
_PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("published_at", T.StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


class ListStore:
    """Lists and logs of sync runs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -----------------------------------------------------------
    def new_attempt(self) -> str:
        return "at-" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def attempt_path(self, table: str, run_id: str, attempt: str) -> str:
        return f"{self.root}/{table}/run_id={run_id}/attempt={attempt}"

    def write(self, df: DataFrame, table: str, run_id: str, attempt: str,
              partition_by: list[str] | None = None) -> str:
        """Write one table of an attempt into its own new folder."""
        path = self.attempt_path(table, run_id, attempt)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, run_id: str, attempt: str) -> None:
        """Make an attempt the visible result of its run (append one marker row)."""
        row = [(run_id, attempt, datetime.now(timezone.utc).isoformat())]
        (literal_rows(self.spark, _PUBLISHED_SCHEMA, row).coalesce(1)
             .write.mode("append").json(f"{self.root}/{PUBLISHED}"))

    # -- reading -----------------------------------------------------------
    def published(self) -> DataFrame:
        """Published attempts, one row per run (the first published attempt wins)."""
        path = f"{self.root}/{PUBLISHED}"
        if not _exists(self.spark, path):
            return literal_rows(self.spark, _PUBLISHED_SCHEMA, [])
        marks = self.spark.read.schema(_PUBLISHED_SCHEMA).json(path)
        return (marks.groupBy("run_id")
                     .agg(F.min_by("attempt", "published_at").alias("attempt"),
                          F.min("published_at").alias("published_at")))

    def published_attempt(self, run_id: str) -> str | None:
        rows = self.published().where(F.col("run_id") == run_id).select("attempt").collect()
        return rows[0][0] if rows else None

    def unfinished_runs(self, table: str) -> list[str]:
        """Run ids with written output in ``table`` but no published attempt."""
        runs = [d.split("=", 1)[1] for d in _list_dirs(self.spark, f"{self.root}/{table}") if d.startswith("run_id=")]
        done = {r[0] for r in self.published().select("run_id").collect()}
        return sorted(r for r in runs if r not in done)

    def newest_run(self, table: str) -> str | None:
        """The run published last among those that wrote ``table``."""
        runs = [d.split("=", 1)[1] for d in _list_dirs(self.spark, f"{self.root}/{table}") if d.startswith("run_id=")]
        done = {r.run_id: r.published_at for r in self.published().collect()}
        return max((r for r in runs if r in done), key=lambda r: (done[r], r), default=None)

    def read_run(self, table: str, run_id: str, schema: T.StructType | None = None) -> DataFrame:
        """The published output of one run, or an error if the run is not published."""
        attempt = self.published_attempt(run_id)
        if attempt is None:
            raise LookupError(f"run {run_id!r} is not published")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.attempt_path(table, run_id, attempt)).parquet(
            self.attempt_path(table, run_id, attempt))

    def read_log(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """All published log rows of ``table`` with their ``run_id``."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(list(schema.fields) + [
                T.StructField("run_id", T.StringType()), T.StructField("attempt", T.StringType())]))
        rows = reader.parquet(f"{self.root}/{table}")
        return rows.join(self.published().select("run_id", "attempt"), ["run_id", "attempt"],
                         "left_semi")
