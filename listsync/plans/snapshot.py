"""Shared pieces of the two snapshot selections and of a sync run's clock."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync import config
from listsync.operators.aggregate import latest_per_key
from listsync.sources.staging import name_violation


@dataclass(frozen=True)
class Snapshot:
    """A selected snapshot: the rows to sync and the rows set aside.

    ``quarantine`` holds name rows that break the staging contract and
    name groups without any date; ``rejected`` holds candidates whose
    details do not fit the staging columns.
    """

    rows: DataFrame
    quarantine: DataFrame
    rejected: DataFrame | None = None

    @property
    def set_aside(self) -> DataFrame:
        """``entity_id``, ``name`` and ``reason`` of all rows that are not synced because they are malformed."""
        keys = self.quarantine.select("entity_id", "name", "reason")
        if self.rejected is None:
            return keys
        return keys.unionByName(self.rejected.select("entity_id", "name", F.lit("wide_address").alias("reason")))


def tag_name_rows(name_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(groups, bad_rows)``: selected name rows grouped by (entity, trimmed name)
    with their latest date (NULL when no row has one), and the rows set aside
    before grouping (NULL names and names wider than the staging column)."""
    tagged = name_rows.select("entity_id", "name", "alt_num", "updated_date", name_violation().alias("reason"))
    return latest_per_key(tagged.where(F.col("reason").isNull())), tagged.where(F.col("reason").isNotNull())


def dateless_rows(groups: DataFrame) -> DataFrame:
    """Quarantine rows for name groups without any date."""
    return (groups.where(F.col("updated_date").isNull())
                  .select("entity_id", "name", F.lit(None).cast("int").alias("alt_num"), "updated_date",
                          F.lit("no_date").alias("reason")))


def name_groups(name_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group selected name rows by (entity, trimmed name) with their latest date.

    Returns ``(groups, quarantine)``.  NULL names and names wider than the
    staging column are quarantined before grouping; groups whose rows carry no
    date at all are quarantined after it.
    """
    groups, bad_rows = tag_name_rows(name_rows)
    return groups.where(F.col("updated_date").isNotNull()), bad_rows.unionByName(dateless_rows(groups))


@dataclass(frozen=True)
class RunClock:
    """The clock of a sync run: ``run_ts`` is UTC wall-clock time, ``zone`` the local zone."""

    run_ts: str = config.DEFAULT_RUN_TS
    zone: str = config.DEFAULT_ZONE

    @property
    def utc(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp_ntz")

    @property
    def local(self) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(self.zone), self.utc)

    @property
    def run_id(self) -> str:
        return "run-" + self.run_ts.replace("-", "").replace(":", "").replace(" ", "T")
