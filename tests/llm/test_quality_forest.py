import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from arealens.llm import quality_forest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)]


def test_counts_equal_counting_by_hand():
    draw = random.Random(2)
    bits = ["a", "B", "é", "日", " ", " ", "\n", "\n", "\t", "#", "|", "a b c ", "line\n", "\x0b", "\x85"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(2000)] + [""]
    found = quality_forest.counts(pa.array([*texts, None]))
    for i, text in enumerate([*texts, ""]):
        assert [int(found[c][i]) for c in quality_forest.COUNTS[:5]] == by_hand(text), repr(text)


def test_forest_isolates_what_differs():
    draw = np.random.default_rng(1)
    forest = quality_forest.grow(draw.normal(0, 1, (2000, 3)))
    usual, far = quality_forest.anomaly(forest, draw.normal(0, 1, (500, 3))), quality_forest.anomaly(forest, draw.normal(9, 1, (500, 3)))
    assert far.min() > np.quantile(usual, 0.99)


def test_held_out_junk_is_dropped_and_good_texts_stay(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(w + "#" * (i % 5 == 0) for w in draw.choices(words, k=draw.randint(20, 200))), int(i % 5 > 0), 1) for i in range(600)]
    stats = quality_forest.with_counts(spark.createDataFrame(rows + [(-1, None, None, 1)], "doc_id long, text string, quality int, n_words int"))
    forest = quality_forest.fit(stats.where("doc_id < 400"))
    found = quality_forest.judge(stats, forest).where("doc_id >= 400").toPandas()
    assert (found.unusual == (found.quality == 0)).mean() > 0.97
    nothing = stats.limit(0)
    assert quality_forest.judge(nothing, quality_forest.fit(nothing)).count() == 0
    assert not quality_forest.judge(stats, quality_forest.fit(nothing)).where("unusual").count()


def test_threshold_counts_every_labelled_row(spark):
    """5% of the good rows look like bad ones; by the order of their hashes, they come late."""
    i = F.col("id")
    usual = [200 + i % 97, 1000 + i % 89, i % 3, F.lit(0), i % 5, F.lit(10), i % 11, i % 13, F.lit(100)]
    rows = spark.range(60000).select(*[c.cast("long").alias(n) for c, n in zip(usual, quality_forest.COUNTS)], F.lit(1).alias("quality"))
    full = rows.withColumn("n_symbols", 150 + F.col("n_symbols") + F.col("n_marks"))
    late = full.where(F.xxhash64(*quality_forest.COUNTS) > 2**62).limit(3000)
    stats = rows.unionAll(late).unionAll(full.limit(3000).withColumn("quality", F.lit(0)))
    judged = quality_forest.judge(stats, quality_forest.fit(stats))
    assert judged.where("quality = 1 and unusual").count() < 0.01 * 63000
