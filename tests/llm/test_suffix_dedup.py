import hashlib
import random
from collections import Counter

import pytest

from arealens.llm import suffix_dedup

SCHEMA = "doc_id long, text string, key string, n_bytes int"


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [8, 21])
def test_equals_counting_all_strings(spark, length):
    draw = random.Random(length)
    letters = "abé "
    passages = ["".join(draw.choices(letters, k=draw.randint(length - 2, 3 * length))) for _ in range(6)]
    texts = [None, "", "short", "z" * 5 * length, "xy" * length]
    for _ in range(120):
        parts = ["".join(draw.choices("abcdefghé日", k=draw.randint(0, 2 * length))) for _ in range(3)]
        texts.append(draw.choice(passages).join(parts))
    texts += texts[10:14] + texts[10:11] * 30
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found] == brute(texts, length)
    assert all(r.key == "k" for r in found)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
