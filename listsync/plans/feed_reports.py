"""Reports and checks over the vendor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.functions.text import normalised, trim_key
from listsync.operators.filters import filter_live
from listsync.operators.graph import connected_components, star_edges
from listsync.plans.main_flow import main_snapshot
from listsync.plans.ownership_flow import ownership_snapshot
from listsync.session import fresh_dir
from listsync.sources.staging import stage_feed_names
from listsync.sources.tables import Tables

CHILD_TABLES = ("feed_names", "feed_addresses", "feed_idents", "feed_dates", "feed_categories",
                "feed_alt_names", "feed_refs")


def feed_category_entity_counts(feed_categories: DataFrame) -> DataFrame:
    """Distinct entities per category (as stored) among live category rows."""
    return filter_live(feed_categories).groupBy("category").agg(F.count_distinct("entity_id").alias("entities"))


def aliases_per_entity(feed_names: DataFrame) -> DataFrame:
    """Rows, distinct trimmed names and distinct alias numbers per entity."""
    return feed_names.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(trim_key("name")).alias("names"),
        F.count_distinct("alt_num").alias("aliases"))


def feed_orphan_children(tables: Tables, children=CHILD_TABLES) -> DataFrame:
    """Rows and distinct entities of each child table without an entity master row."""
    known = tables.feed_entities.select("entity_id").distinct()
    parts = []
    for name in children:
        orphans = getattr(tables, name).select("entity_id").join(known, "entity_id", "left_anti")
        parts.append(orphans.agg(F.lit(name).alias("source_table"), F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct("entity_id").alias("orphan_entities")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def names_on_both_lists(tables: Tables) -> DataFrame:
    """(entity, name) keys that both the main and the ownership selection pick."""
    main = main_snapshot(tables).rows.select("entity_id", "name", F.col("updated_date").alias("main_date"))
    own = ownership_snapshot(tables).rows.select("entity_id", "name", F.col("updated_date").alias("ownership_date"))
    return main.join(own, ["entity_id", "name"], "inner")


def approx_distinct_names_by_country(feed_names: DataFrame, feed_addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (entity, trimmed name) pairs per country of live addresses.

    HyperLogLog++ with relative standard deviation ``rsd``: each map task
    keeps a fixed-size sketch per country, whatever the data size.
    """
    countries = filter_live(feed_addresses).select("entity_id", "country").distinct()
    names = (feed_names.where(F.col("name").isNotNull())
             .select("entity_id", trim_key("name").alias("name")).distinct())
    pairs = names.join(countries, "entity_id")
    return pairs.groupBy("country").agg(
        F.approx_count_distinct(F.xxhash64("entity_id", "name"), rsd).alias("names"))


def entity_identity_clusters(feed_idents: DataFrame) -> DataFrame:
    """Entities linked transitively through shared identity numbers (trimmed, case-blind)."""
    live = (filter_live(feed_idents).where(F.col("ident_number").isNotNull())
            .select("entity_id", normalised("ident_number").alias("number")))
    nodes = live.select(F.col("entity_id").alias("node")).distinct()
    comps = connected_components(nodes, star_edges(live, "entity_id", "number"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("entity_id"),
                                                 F.col("component").alias("cluster_id"), "size")


# -- jobs over a table folder ------------------------------------------------

def feed_category_entity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_category_entity_counts(Tables(spark, tables_dir).feed_categories)


def aliases_per_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aliases_per_entity(Tables(spark, tables_dir).feed_names)


def feed_orphan_children_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orphan report to a new folder and read it back."""
    path = fresh_dir(spark, "orphan_report")
    feed_orphan_children(Tables(spark, tables_dir)).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def stage_feed_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined name rows to a new folder and read them back."""
    path = fresh_dir(spark, "name_quarantine")
    stage_feed_names(Tables(spark, tables_dir).feed_names).write.parquet(path)
    return spark.read.parquet(path)


def names_on_both_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_on_both_lists(Tables(spark, tables_dir))


def approx_distinct_names_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_distinct_names_by_country(t.feed_names, t.feed_addresses)


def entity_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_identity_clusters(Tables(spark, tables_dir).feed_idents)
