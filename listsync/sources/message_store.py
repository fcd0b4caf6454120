"""Message store: raw payment messages upserted by id.

Layout under ``root``::

    rows/seq=<n>/attempt=<a>      rows of the n-th load, one per id (or a compacted base)
    rejected/seq=<n>/attempt=<a>  rows of that load without an id
    _loads/                       json rows (batch_id, seq, attempt, kind, loaded_at)

A load writes only its own rows (collapsed to one per id) to new folders and
then records them; readers look at recorded folders only.  So a load that stops
before it is recorded leaves nothing visible and is simply tried again, and a
batch id already recorded is not loaded again.  Readers take, per id, the row
of the highest sequence number, so a later batch replaces rows by id and adds
new ids.  A store of a stream, whose rows arrive in any order, takes the
greatest row over all loads instead (``later_wins=False``).  A write costs the size of its batch, not of the store; ``compact``
folds everything into a new base when the number of loads grows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync.session import literal_rows

from listsync.sources.store import _exists
from listsync.sources.tables import PAY_MESSAGES

_LOADS = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("seq", T.LongType()),
                       T.StructField("attempt", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("loaded_at", T.StringType())])
STORE_COLUMNS = ["id", "client_reference_no", "channel", "created_date", "raw_message"]


def message_store_rows(messages: DataFrame) -> DataFrame:
    """One row per message id: exact repeats collapse; otherwise the row with the
    greatest created_date, then the greatest raw_message, is kept."""
    best = F.max(F.struct("created_date", "raw_message", "client_reference_no", "channel")).alias("_row")
    return (messages.where(F.col("id").isNotNull()).groupBy("id").agg(best)
                    .select("id", "_row.client_reference_no", "_row.channel", "_row.created_date",
                            "_row.raw_message"))


class MessageStore:
    def __init__(self, spark: SparkSession, root: str, later_wins: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.later_wins = later_wins

    def _loads(self) -> DataFrame | None:
        path = f"{self.root}/_loads"
        return self.spark.read.schema(_LOADS).json(path) if _exists(self.spark, path) else None

    def _record(self, batch_id: str, seq: int, attempt: str, kind: str) -> None:
        row = [(batch_id, seq, attempt, kind, datetime.now(timezone.utc).isoformat())]
        literal_rows(self.spark, _LOADS, row).coalesce(1).write.mode("append").json(f"{self.root}/_loads")

    def _state(self) -> tuple[int, int]:
        """(last sequence number, sequence number of the newest compacted base or 0)."""
        loads = self._loads()
        if loads is None:
            return 0, 0
        row = loads.agg(F.max("seq"), F.max(F.when(F.col("kind") == "compact", F.col("seq")))).collect()[0]
        return row[0] or 0, row[1] or 0

    def _recorded(self, kind: str, since: int = 0) -> list[str]:
        """Folders of ``kind`` (rows or rejected) of the recorded loads from ``since`` on."""
        loads = self._loads()
        if loads is None:
            return []
        found = loads.where(F.col("seq") >= since).select("seq", "attempt").distinct().collect()
        paths = [f"{self.root}/{kind}/seq={r.seq}/attempt={r.attempt}" for r in sorted(found)]
        return [p for p in paths if _exists(self.spark, p)]

    def _read(self, paths: list[str], kind: str) -> DataFrame:
        schema = T.StructType(list(PAY_MESSAGES.fields) + [T.StructField("seq", T.LongType())])
        if not paths:
            return literal_rows(self.spark, schema, [])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*paths)

    def read(self) -> DataFrame:
        """One row per id: that of the newest load that carries the id, or the greatest of all loads."""
        rows = self._read(self._recorded("rows", self._state()[1]), "rows")
        order = ["seq"] if self.later_wins else []
        best = F.max(F.struct(*order, "created_date", "raw_message", "client_reference_no", "channel")).alias("_r")
        return (rows.groupBy("id").agg(best)
                    .select("id", "_r.client_reference_no", "_r.channel", "_r.created_date", "_r.raw_message"))

    def rejected(self) -> DataFrame:
        """Rows without an id of all recorded loads."""
        return self._read(self._recorded("rejected"), "rejected").select(*STORE_COLUMNS)

    def load(self, batch: DataFrame, batch_id: str) -> int:
        """Upsert one batch; returns its sequence number."""
        loads = self._loads()
        if loads is not None:
            seen = loads.where((F.col("batch_id") == batch_id) & (F.col("kind") == "batch")).select("seq").collect()
            if seen:
                return seen[0][0]
        seq, attempt = self._state()[0] + 1, uuid.uuid4().hex
        rejected = batch.where(F.col("id").isNull())
        if not rejected.isEmpty():
            rejected.select(*STORE_COLUMNS).write.parquet(f"{self.root}/rejected/seq={seq}/attempt={attempt}")
        message_store_rows(batch).select(*STORE_COLUMNS).write.parquet(f"{self.root}/rows/seq={seq}/attempt={attempt}")
        self._record(batch_id, seq, attempt, "batch")
        return seq

    def compact(self) -> int:
        """Write the current rows as a new base; later reads skip the older loads."""
        current = self.read()
        seq, attempt = self._state()[0] + 1, uuid.uuid4().hex
        current.write.parquet(f"{self.root}/rows/seq={seq}/attempt={attempt}")
        self._record(f"compact-{seq}", seq, attempt, "compact")
        return seq


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw message files (parquet) read with the declared message schema."""
    return spark.read.schema(PAY_MESSAGES).parquet(path)
