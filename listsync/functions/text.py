"""Text expressions: match keys, widths and strict concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: str | Column) -> Column:
    """Match key of a name: trailing spaces removed; case, accents and inner spaces kept."""
    return F.rtrim(col(c))


def text_length(c: str | Column) -> Column:
    """Length in characters (code points) ignoring trailing spaces."""
    return F.length(F.rtrim(col(c)))


def truncate_text(c: str | Column, n: int) -> Column:
    """The first ``n`` characters; NULL stays NULL."""
    return F.substring(col(c), 1, n)


def default_if_null(c: str | Column, value: str = "") -> Column:
    return F.coalesce(col(c), F.lit(value))


def concat_strict(*cols: str | Column) -> Column:
    """Concatenation that is NULL when any part is NULL."""
    return F.concat(*[col(c) for c in cols])


def key_as_text(c: str | Column) -> Column:
    """An entity id as decimal text, as stored in a list row's remark."""
    return col(c).cast("string")


def text_as_key(c: str | Column) -> Column:
    """A remark read as an integer entity id; NULL when it is not an integer."""
    return col(c).try_cast("long")


def normalised(c: str | Column) -> Column:
    """Surrounding spaces removed and lower-cased, for case-blind comparisons."""
    return F.lower(F.trim(col(c)))


def contains_any(c: str | Column, needles, ignore_case: bool = False) -> Column:
    """True when the text holds any needle as a substring (OR of contains tests)."""
    target = F.lower(col(c)) if ignore_case else col(c)
    tests = [target.contains(n.lower() if ignore_case else n) for n in needles]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
