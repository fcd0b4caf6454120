"""Readers and word rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.sources.tables import table_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null and for texts without words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
