"""Small helpers on DataFrames shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare(df: DataFrame, *names: str) -> list[str]:
    """Column names that ``df`` does not use yet, made from ``names`` by appending underscores."""
    used = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out


def same(left: Column, right: Column) -> Column:
    """Equality under which null equals null, so that rows without a key stay together."""
    return left.eqNullSafe(right)


def column(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")
