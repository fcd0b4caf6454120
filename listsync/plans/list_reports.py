"""Reports over the maintained lists, and the export read by the screening engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.text import trim_key
from listsync.session import stable_dir
from listsync.sources.exports import VersionedFolder
from listsync.sources.tables import Tables


def list_group_status_counts(list_entries: DataFrame) -> DataFrame:
    """Entries and distinct trimmed names per (list, group, deletion state), NULLs as values."""
    return list_entries.groupBy("list_name", "group_id", "d_ind").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(trim_key("spec_name")).alias("names"))


def list_duplicate_keys(list_entries: DataFrame) -> DataFrame:
    """Keys (list, group, trimmed name, remark) held by two or more entries."""
    keyed = (list_entries.where(F.col("group_id").isNotNull() & F.col("spec_name").isNotNull()
                                & F.col("remark").isNotNull())
             .withColumn("spec_name", trim_key("spec_name")))
    return (keyed.groupBy("list_name", "group_id", "spec_name", "remark")
                 .agg(F.count(F.lit(1)).alias("entries"),
                      F.count(F.when(F.col("d_ind") == "N", F.lit(1))).alias("active"),
                      F.count_distinct("updated_date").alias("dates"))
                 .where(F.col("entries") >= 2))


def list_max_id(list_entries: DataFrame) -> DataFrame:
    """Greatest id per list over all groups and states."""
    return list_entries.groupBy("list_name").agg(F.max("ent_num").alias("max_ent_num"))


def active_entries(list_entries: DataFrame, list_name: str = "main", group: int = config.MAIN_GROUP) -> DataFrame:
    """Active entries of one list group as the screening engine reads them."""
    rows = list_entries.where((F.col("list_name") == list_name) & (F.col("group_id") == group)
                              & (F.col("d_ind") == "N"))
    return rows.select("ent_num", trim_key("spec_name").alias("name"), "remark", "updated_date")


def export_active(list_entries: DataFrame, folder: str, list_name: str = "main",
                  group: int = config.MAIN_GROUP) -> DataFrame:
    """Write the active entries as the new current export of ``folder`` and return it."""
    exports = VersionedFolder(list_entries.sparkSession, folder)
    exports.replace(active_entries(list_entries, list_name, group))
    return exports.read()


# -- jobs over a table folder ------------------------------------------------

def list_group_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_group_status_counts(Tables(spark, tables_dir).list_entries)


def list_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_duplicate_keys(Tables(spark, tables_dir).list_entries)


def list_max_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_max_id(Tables(spark, tables_dir).list_entries)


def list_export_active_job(spark: SparkSession, tables_dir: str, list_name: str = "main",
                           group: int = config.MAIN_GROUP) -> DataFrame:
    """Export the active entries of one list group, replacing that group's previous export whole."""
    folder = stable_dir(spark, "list_export", tables_dir, list_name, str(group))
    return export_active(Tables(spark, tables_dir).list_entries, folder, list_name, group)
