"""Staging checks: quarantine feed rows that break the declared staging shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsync import config
from listsync.functions.text import text_length


def name_violation(name: str = "name"):
    """Reason a name breaks the staging contract, or NULL: NULL names and names
    wider than the declared column (trailing spaces not counted)."""
    c = F.col(name)
    return (F.when(c.isNull(), "null_name")
             .when(text_length(c) > config.NAME_WIDTH, "long_name"))


def stage_feed_names(feed_names: DataFrame) -> DataFrame:
    """Feed name rows that break the staging contract, each with its ``reason``."""
    return (feed_names.select("entity_id", "name", "alt_num", "updated_date",
                              name_violation().alias("reason"))
                      .where(F.col("reason").isNotNull()))


def split_valid(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` by a reason column that is NULL for valid rows."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def value_faults(schema, required=(), widths: dict | None = None, unreadable: dict | None = None) -> Column:
    """The values of a row that don't fit a declared shape: an array of column_name, reason and length.

    Reasons are "missing" (NULL in a ``required`` column), "too_long" (text over
    its ``widths`` entry, trailing spaces not counted; ``length`` has its
    characters) and "invalid" (a value that doesn't convert to the declared
    type, or for which the condition in ``unreadable`` holds).
    """
    widths, unreadable = widths or {}, unreadable or {}
    fault = lambda name, reason, length=F.lit(None).cast("int"): F.struct(
        F.lit(name).alias("column_name"), F.lit(reason).alias("reason"), length.alias("length"))
    faults = []
    for field in schema.fields:
        value = F.col(field.name)
        lost = unreadable.get(field.name, value.isNotNull() & value.try_cast(field.dataType).isNull())
        test = F.when(lost, fault(field.name, "invalid"))
        if field.name in required:
            test = test.when(value.isNull(), fault(field.name, "missing"))
        if field.name in widths:
            test = test.when(text_length(value) > widths[field.name], fault(field.name, "too_long", text_length(value)))
        faults.append(test)
    return F.array_compact(F.array(*faults))


def conform_schema(df: DataFrame, schema, not_null=(), widths: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Load rows into a declared shape; returns ``(valid, rejected)``.

    Columns are cast to the declared types (a value that does not convert
    becomes NULL rather than failing the load), declared columns missing from
    ``df`` are filled with NULL, and extra columns are dropped.  Rows with a
    NULL in a ``not_null`` column, or text wider than its ``widths`` entry
    (trailing spaces not counted), are rejected with a ``reason`` naming the
    first broken column.
    """
    widths = widths or {}
    present = set(df.columns)
    shaped = df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in present
                          else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
    reason = None
    for name in not_null:
        check = F.col(name).isNull()
        reason = F.when(check, F.lit(f"null_{name}")) if reason is None else reason.when(check, F.lit(f"null_{name}"))
    for name, width in widths.items():
        check = text_length(name) > width
        reason = F.when(check, F.lit(f"wide_{name}")) if reason is None else reason.when(check, F.lit(f"wide_{name}"))
    if reason is None:
        return shaped, shaped.limit(0).withColumn("reason", F.lit(None).cast("string"))
    return split_valid(shaped, reason)
