"""Drop the lines that a site repeats over many of its pages.

Navigation, notices and footers stand on a large share of the pages of one site. For every site,
the pages holding a line are counted and divided by the site's pages; lines above a ratio go, on
every page of that site. A line common on one site stays on others where it is rare. Pages of equal
text count as one, or else a page copied often enough would lose all its lines.

Everything runs as Spark expressions. Only hashes of sites' lines and texts are shuffled, after
partial counts. A site can have at most (average lines per page / ratio) such lines, so the lines to drop
travel to the pages as one short array per site and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column, same, spare

BROADCAST_LINES = 1_000_000
SALTS = 64


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.1,
                     min_pages: int = 10) -> DataFrame:
    """Per site with such lines, one row (site, lines): the hashes of its boilerplate lines.

    A line counts once a page, without blanks at its ends. It is boilerplate if it stands on more
    than ``ratio`` of the site's pages and on at least ``min_pages`` of them; pages are the distinct
    texts of the site. Blank lines never are.
    Rows without a site form one site.
    """
    rows = docs.select(column(site).alias("site"), column(text).alias("text"), F.xxhash64(column(text)).alias("page"))
    pages = rows.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    found = (
        rows.select("site", "page", F.explode(F.array_distinct(F.transform(lines, _key))).alias("line"))
        .groupBy("site", "line").agg(F.count_distinct("page").alias("n"))
        .where(F.col("n") >= min_pages)
    )
    p = pages.select(F.col("site").alias("of"), "pages")
    return (
        found.join(p, same(found["site"], p["of"])).where(F.col("n") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.1,
                     min_pages: int = 10, removed: str | None = None, counted: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's site taken out of ``text``.

    All rows and columns stay. A text that loses all its lines becomes empty; a null text stays
    null; texts without such lines keep every byte. ``removed`` names a column for the number of
    lines taken out; ``counted`` another text column, over which boilerplate is counted.
    """
    found = materialize(site_boilerplate(docs, site, counted or text, ratio, min_pages), "boilerplate")
    of, lines, salt, kept = spare(docs, "_site", "_lines", "_salt", "_kept")
    found = found.select(F.col("site").alias(of), F.col("lines").alias(lines))
    n = found.agg(F.coalesce(F.sum(F.size(lines)), F.lit(0))).first()[0]
    on = same(column(site), F.col(of))
    if n <= BROADCAST_LINES:
        joined = docs.join(F.broadcast(found), on, "left")
    else:  # too many for every executor: spread each site's pages over salted copies of its lines
        found = found.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        key = F.pmod(F.xxhash64(column(text)), F.lit(SALTS)).cast("int")
        joined = docs.join(found, on & (key == F.col(salt)), "left").drop(salt)
    every = F.split(column(text), "\n")
    rest = F.filter(every, lambda x: ~F.array_contains(F.col(lines), _key(x)))
    joined = joined.withColumn(kept, F.when(F.col(lines).isNotNull(), rest))
    gone = F.coalesce(F.size(every) - F.size(kept), F.lit(0))
    changed = F.when(F.col(kept).isNotNull() & (gone > 0), F.array_join(kept, "\n")).otherwise(column(text))
    out = [changed.alias(c) if c == text else column(c) for c in docs.columns]
    if removed:
        out.append(F.when(F.col(kept).isNull(), 0).otherwise(gone).alias(removed))
    return joined.select(*out)
