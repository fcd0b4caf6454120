"""Load the candidates of both lists into their declared staging shape and report what doesn't fit.

The syncs set whole rows aside; this report names every single value that is
missing, too long or lost in conversion, so the vendor's data can be mended
before a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync import config
from listsync.functions.text import trim_key
from listsync.operators.filters import primary_strength_names
from listsync.plans.feed_details import entity_details
from listsync.plans.ownership_flow import entity_reference_string, non_osn_names, owned_controlled_entities
from listsync.session import fresh_dir, materialize
from listsync.sources.settings import run_settings, setting
from listsync.sources.staging import conform_schema, value_faults
from listsync.sources.store import ListStore
from listsync.sources.tables import Tables

STAGING = T.StructType([T.StructField("entity_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in config.STAGING_WIDTHS]])
REQUIRED = ("name", "updated_date")


def _groups(names: DataFrame) -> DataFrame:
    """Selected names with their latest date; a missing name forms a group too."""
    return names.groupBy("entity_id", trim_key("name").alias("name")).agg(F.max("updated_date").alias("updated_date"))


def main_candidates(tables: Tables) -> DataFrame:
    """Names selected for the main list with their details, before any check."""
    settings = run_settings(tables.sys_params)
    groups = _groups(primary_strength_names(tables.feed_names, setting(settings, "alt_mask")))
    details = entity_details(groups.select("entity_id").distinct(), tables, setting(settings, "other_ident_code"))
    return groups.join(details, "entity_id", "left")


def ownership_candidates(tables: Tables) -> DataFrame:
    """Names selected for the ownership list with their reference as address, before any check."""
    entities = owned_controlled_entities(tables.feed_entities, tables.feed_categories).select("entity_id")
    groups = _groups(non_osn_names(tables.feed_names.join(entities, "entity_id", "left_semi"), tables.feed_alt_names))
    references = entity_reference_string(tables.feed_refs.join(entities, "entity_id", "left_semi"))
    return groups.join(references.select("entity_id", F.col("reference").alias("address")), "entity_id", "left")


def load_staging(tables: Tables, store: ListStore, run_id: str) -> DataFrame:
    """Stage the candidates of both lists under ``run_id``; returns the values that don't fit.

    ``main_staged`` and ``ownership_staged`` get the rows that can be staged,
    ``staging_faults`` the report: list_name, entity_id, name, column_name,
    reason and length.  All are published together.
    """
    attempt, reports = store.new_attempt(), []
    for name, candidates in (("main", main_candidates(tables)), ("ownership", ownership_candidates(tables))):
        candidates = materialize(candidates, f"{name}_staging")
        lost = {"dob": F.coalesce(F.col("dob_kind") == "invalid", F.lit(False))} if name == "main" else {}
        shaped = candidates.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING.fields
                                          if f.name not in candidates.columns])
        faults = value_faults(STAGING, REQUIRED, config.STAGING_WIDTHS, lost)
        reports.append(shaped.select(F.lit(name).alias("list_name"), "entity_id", "name", F.inline(faults)))
        store.write(conform_schema(candidates, STAGING, REQUIRED, config.STAGING_WIDTHS)[0], f"{name}_staged", run_id, attempt)
    store.write(reports[0].unionByName(reports[1]), "staging_faults", run_id, attempt)
    store.publish(run_id, attempt)
    return store.read_run("staging_faults", run_id)


def staging_load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of both lists' candidates that is missing, too long or doesn't convert."""
    return load_staging(Tables(spark, tables_dir), ListStore(spark, fresh_dir(spark, "staging_load")), "staging")
