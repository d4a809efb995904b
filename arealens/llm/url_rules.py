"""Judge URLs by given rules, and by association rules mined from the URLs that those decide.

A given rule names a host, which stands for its subdomains too, and the start of a path; the
longest rule that fits decides. The URLs decided so are labels: FP-growth mines which combinations
of URL tokens go with a verdict, and combinations of enough support and confidence become rules for
all other URLs. They are found by an inverted index from a rule's rarest item. URLs differing only
in numbers share their tokens, and each distinct set of tokens is judged once.

Tokens that the labels always show together, such as the parameters of one search form, say the
same thing. They become one item before the mining, which would otherwise list all their subsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .frames import column

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    host, path = (F.coalesce(F.regexp_extract(url, _URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; null where none fits."""
    found = verdict = F.lit(None).cast("string")
    for said, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.lit(name + start)).otherwise(found)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return found, verdict


def tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL: parts of the host, segments of the path with digits as 0, names of parameters."""
    parts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    segments = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("p:"), x))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]*)")), lambda x: F.concat(F.lit("q:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(parts, segments, names), lambda x: F.length(x) > 2)))


def frequent_items(labelled: DataFrame, support: float) -> DataFrame:
    """(token, item) of the tokens frequent enough for a rule, from rows (tokens, verdict, urls).

    Tokens that occur in exactly the same rows share an item, the least of them. A token's rows are
    compared by their number and two sums of hashes.
    """
    total = labelled.agg(F.coalesce(F.sum("urls"), F.lit(0))).first()[0]
    marks = [F.xxhash64(F.lit(seed), "verdict", "tokens").alias(name) for seed, name in enumerate("ab")]
    found = (
        labelled.select(F.explode("tokens").alias("token"), "urls", *marks)
        .groupBy("token").agg(F.sum("urls").alias("urls"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .where(F.col("urls") >= support * total)
    )
    same = found.groupBy("urls", "a", "b").agg(F.min("token").alias("item"), F.collect_list("token").alias("token"))
    return same.select(F.explode("token").alias("token"), "item")


def mine(labelled: DataFrame, items: DataFrame, support: float, confidence: float) -> DataFrame:
    """(needs, verdict, confidence, support) from rows (tokens, verdict, urls); ``needs`` are items."""
    baskets = (
        labelled.select("*", F.explode_outer("tokens").alias("token")).join(items, "token", "left")
        .groupBy("tokens", "verdict", "urls").agg(F.collect_set("item").alias("items"))
        .select(F.concat("items", F.array(F.concat(F.lit("="), F.col("verdict")))).alias("items"), F.explode(F.sequence(F.lit(1), "urls")))
    )
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets.select("items")).associationRules
    plain = ~F.exists("antecedent", lambda x: x.startswith("="))
    return found.where(F.col("consequent")[0].startswith("=") & plain).select(
        F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], 2, 99).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", support: float = 0.01, confidence: float = 0.7,
               default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule, verdict and confidence (1 for given rules, null by default).

    A mined rule matches a URL with a token of each of its items. Where several match, the surest
    wins, then the best supported, then the one of most items.
    Columns of those names in ``pages`` are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "confidence", "_tokens")
    host, path = host_and_path(column(url))
    judged = pages.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict, "_tokens": tokens(F.col("host"), F.col("path"), column(url))})
    labelled = judged.where("verdict is not null").groupBy(F.col("_tokens").alias("tokens"), "verdict").agg(F.count(F.lit(1)).alias("urls"))
    labelled = materialize(labelled, "labelled-urls")
    items = materialize(frequent_items(labelled, support), "url-items")
    mined = materialize(mine(labelled, items, support, confidence), "url-rules")
    counts = judged.where("verdict is null").groupBy("_tokens").agg(F.count(F.lit(1)).alias("urls"))
    held = (
        counts.select("_tokens", "urls", F.explode("_tokens").alias("token")).join(items, "token")
        .groupBy("_tokens", "urls").agg(F.collect_set("item").alias("items"))
    )
    held = materialize(held, "url-tokens")
    each = held.select("_tokens", "items", F.explode("items").alias("item"), "urls")
    often = each.groupBy("item").agg(F.sum("urls").alias("urls"))
    index = (
        mined.withColumn("item", F.explode("needs")).join(often, "item")
        .groupBy("needs", "verdict", "confidence", "support").agg(F.min_by("item", F.struct("urls", "item")).alias("item"))
    )
    best = (
        each.drop("urls").join(index, "item").where(F.size(F.array_except("needs", "items")) == 0)
        .groupBy("_tokens").agg(F.max(F.struct("confidence", "support", F.size("needs").alias("n"), F.col("verdict").alias("said"))).alias("best"))
        .select("_tokens", F.col("best.said").alias("said"), F.col("best.confidence").alias("sure"))
    )
    return judged.join(best, "_tokens", "left").select(
        *[column(c) for c in pages.columns], "host", "path", "rule", F.coalesce("verdict", "said", F.lit(default)).alias("verdict"),
        F.when(F.col("rule").isNotNull(), 1.0).otherwise(F.col("sure")).alias("confidence"))
