"""Label expressions: demographic categories, significance stars, quadrants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population share columns and the group names they stand for, in priority order.
MAJORITY_SHARES = [("pct_white", "White"), ("pct_black", "Black"), ("pct_hispanic", "Hispanic")]


def majority_category(shares=MAJORITY_SHARES, threshold: float = 50.0) -> Column:
    """First share strictly above ``threshold`` gives ``Majority <name>``, else ``Diverse``.

    A NULL share never matches, so a row with all shares missing is ``Diverse``.
    """
    expr = F.lit("Diverse")
    for col, name in reversed(shares):
        expr = F.when(F.col(col) > threshold, F.lit(f"Majority {name}")).otherwise(expr)
    return expr


def plurality_category(shares=MAJORITY_SHARES) -> Column:
    """Label of the largest non-NULL share (``Plurality <name>``); ties go to the earlier share.

    NULL when every share is NULL.
    """
    top = F.greatest(*[F.col(c) for c, _ in shares])
    expr = F.lit(None).cast("string")
    for col, name in reversed(shares):
        expr = F.when(F.col(col) == top, F.lit(f"Plurality {name}")).otherwise(expr)
    return expr


def significance_stars(p: Column) -> Column:
    """``***`` below 0.001, ``**`` below 0.01, ``*`` below 0.05, else ``ns`` (also for NULL)."""
    return (
        F.when(p < 0.001, "***")
        .when(p < 0.01, "**")
        .when(p < 0.05, "*")
        .otherwise("ns")
    )
