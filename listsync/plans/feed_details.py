"""Per-entity details of the feed: first live address and identity document,
birth date and gender.

Each detail is an aggregate per entity (``min_by`` over a struct, or boolean
ORs), so Spark combines map-side and shuffles at most one row per entity per
input partition, whatever the skew of the child tables.  All of them come out
hash-partitioned on ``entity_id``, so joining them to each other needs no
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.codes import gender_code, ident_code
from listsync.functions.dates import birth_date_fields
from listsync.functions.text import truncate_text
from listsync.operators.aggregate import first_per_key
from listsync.operators.filters import filter_live
from listsync.sources.settings import run_settings, setting
from listsync.sources.tables import Tables


def first_live_address(feed_addresses: DataFrame) -> DataFrame:
    """The least-id live address row of each entity, city and country cut to 100 characters."""
    first = first_per_key(filter_live(feed_addresses), "entity_id", "id", ["address", "city", "country"])
    return first.select("entity_id", "id", "address",
                        truncate_text("city", config.CITY_WIDTH).alias("city"),
                        truncate_text("country", config.COUNTRY_WIDTH).alias("country"))


def first_live_ident(feed_idents: DataFrame, code: Column) -> DataFrame:
    """The least-id live identity document of each entity, its type reduced to ``code``."""
    first = first_per_key(filter_live(feed_idents), "entity_id", "id", ["ident_type", "ident_number"])
    return first.select("entity_id", "id", ident_code(F.col("ident_type"), code).alias("ident_type"),
                        truncate_text("ident_number", config.IDENT_NUMBER_WIDTH).alias("ident_number"))


def entity_birth_date(feed_dates: DataFrame) -> DataFrame:
    """Birth date text and its kind from each entity's least-id live birth-date record."""
    births = filter_live(feed_dates).where(F.col("date_type") == config.BIRTH_DATE_TYPE)
    first = first_per_key(births, "entity_id", "id", ["info_year", "info_month", "info_day"])
    dob, kind = birth_date_fields("info_year", "info_month", "info_day")
    return first.select("entity_id", "info_year", "info_month", "info_day", dob.alias("dob"), kind.alias("kind"))


def entity_gender(feed_entities: DataFrame) -> DataFrame:
    """One gender code per entity with a live master row: 'F' wins over 'M', else NULL."""
    code = gender_code(F.col("gender"))
    per_entity = filter_live(feed_entities).groupBy("entity_id").agg(
        F.bool_or(code == "F").alias("_f"), F.bool_or(code == "M").alias("_m"))
    return per_entity.select("entity_id", F.when(F.col("_f"), "F").when(F.col("_m"), "M").alias("gender"))


def entity_details(entities: DataFrame, tables: Tables, code: Column) -> DataFrame:
    """Details of the given entities (one row each, NULL where a detail is missing)."""
    addr = first_live_address(tables.feed_addresses).select("entity_id", "address", "city", "country")
    ident = first_live_ident(tables.feed_idents, code).select("entity_id", "ident_type", "ident_number")
    dob = entity_birth_date(tables.feed_dates).select("entity_id", "dob", F.col("kind").alias("dob_kind"))
    gender = entity_gender(tables.feed_entities)
    out = entities
    for detail in (addr, ident, dob, gender):
        out = out.join(detail, "entity_id", "left")
    return out


# -- jobs over a table folder ------------------------------------------------

def run_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alt-strength mask and the 'other identification' code of a sync run."""
    return run_settings(Tables(spark, tables_dir).sys_params)


def first_live_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_live_address(Tables(spark, tables_dir).feed_addresses)


def first_live_ident_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_live_ident(t.feed_idents, setting(run_settings(t.sys_params), "other_ident_code"))


def entity_birth_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_birth_date(Tables(spark, tables_dir).feed_dates)


def entity_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_gender(Tables(spark, tables_dir).feed_entities)
