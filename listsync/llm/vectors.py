"""Rules for embedding vectors shared by the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` (array of doubles) of the rows that can be compared by cosine.

    Left out are rows with a null vec_id, null, empty and zero vectors and those
    with a null or non-finite component.  Only vectors of equal length compare.
    """
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col("vec_id").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & sound)


def matrix(v: pd.Series) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of doubles."""
    return np.stack([np.asarray(x, np.float64) for x in v]) if len(v) else np.zeros((0, 1))


def matrices(v: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector in a column, the places of those vectors and their matrix."""
    lengths = np.array([len(x) for x in v], np.int64)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, matrix(v.iloc[at])


def units(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``.

    Each row is summed on its own, so equal vectors give equal values wherever they stand.
    """
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def cosine_column(a: Column, b: Column) -> Column:
    """Cosine of two columns of vectors, equally long in each row."""
    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        out = np.zeros(len(x))
        for at, rows in matrices(x):
            out[at] = cosines(rows, matrix(y.iloc[at]))
        return pd.Series(out)

    return cosine(a, b)
