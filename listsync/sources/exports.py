"""A folder whose content is replaced whole by each new export.

Each export is written into its own new ``v=<stamp>`` folder and then named
current by appending a row to ``_current``; readers follow the latest row.
The switch is a single small append, so a reader sees either the previous
export or the new one, never a mix, and nothing is deleted in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync.session import literal_rows

from listsync.sources.store import _exists

_CURRENT = T.StructType([T.StructField("version", T.StringType()), T.StructField("written_at", T.StringType())])


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, df: DataFrame) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        row = [(version, datetime.now(timezone.utc).isoformat())]
        literal_rows(self.spark, _CURRENT, row).coalesce(1).write.mode("append").json(f"{self.root}/_current")
        return version

    def current(self) -> str | None:
        path = f"{self.root}/_current"
        if not _exists(self.spark, path):
            return None
        rows = self.spark.read.schema(_CURRENT).json(path).orderBy(F.col("written_at").desc()).limit(1).collect()
        return rows[0][0] if rows else None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise LookupError(f"nothing exported to {self.root} yet")
        return self.spark.read.parquet(f"{self.root}/v={version}")
