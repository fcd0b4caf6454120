"""Joins Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def or_join(left: DataFrame, right: DataFrame, key_pairs: list[tuple[str, str]],
            how: str = "left") -> DataFrame:
    """Join on ``l1 = r1 OR l2 = r2 OR ...`` without a nested-loop join.

    Each key pair becomes its own equi-join (hash or sort-merge, so it scales);
    pair ``i`` keeps only matches that no earlier pair already produced, so a
    pair of rows matching several ways appears once.  Repeated rows on either
    side all count, as in the OR join itself.  With ``how="left"`` every left
    row without any match is added once with NULL right columns (found by
    anti joins, so no unique row id is needed).

    Column names of ``left`` and ``right`` must be disjoint.
    """
    parts = []
    for i, (lk, rk) in enumerate(key_pairs):
        cond = left[lk] == right[rk]
        earlier = None
        for plk, prk in key_pairs[:i]:
            hit = F.coalesce(left[plk] == right[prk], F.lit(False))
            earlier = hit if earlier is None else (earlier | hit)
        joined = left.join(right, cond, "inner")
        if earlier is not None:
            joined = joined.where(~earlier)
        parts.append(joined)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if how == "inner":
        return out
    if how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    unmatched = left
    for lk, rk in key_pairs:
        unmatched = unmatched.join(right.select(F.col(rk).alias("_k")).where(F.col("_k").isNotNull()),
                                   unmatched[lk] == F.col("_k"), "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return out.unionByName(unmatched.select(*left.columns, *nulls))


def or_anti_join(left: DataFrame, right: DataFrame, key_pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``left`` matching no row of ``right`` under any key pair."""
    out = left
    for lk, rk in key_pairs:
        keys = right.select(F.col(rk).alias("_k")).where(F.col("_k").isNotNull())
        out = out.join(keys, out[lk] == F.col("_k"), "left_anti")
    return out


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys`` (an EXISTS test)."""
    return df.join(keys.select(on), on, "left_semi")
