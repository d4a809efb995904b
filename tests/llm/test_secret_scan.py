import random
import re

import pytest

from arealens.llm import secret_scan
from arealens.llm.secret_scan import Rule, trigram_query

BASE = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def by_hand(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, rule, group, least) in enumerate(BASE)
             for m in rule.finditer(text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def texts(count):
    """Made-up texts with pieces of credentials, none of them real."""
    draw = random.Random(9)
    bits = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "apikey", "\"", "'", " ", " ", ":", "=", "é", "😀", "\n", "x",
            "abcdefgh", "Zz9+/_.=-", "AKIA", "ABCDEFGH1234", "AKIA0123456789AB", "0123456789abcdef" * 2, "deadbeef", "K", "$1", "\\"]
    return ["".join(draw.choices(bits, k=draw.randint(0, 25))) for _ in range(count)]


def test_base_rules_equal_matching_by_hand(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts(1500))] + [(None, None, 0), (None, "token=abcdefgh", 1), (3, "secret: abcdefgh", 2), (3, "none", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets int").repartition(3)
    out = secret_scan.find_secrets(docs, rules=secret_scan.RULES[:3])
    assert out.columns == ["doc_id", "text", "secrets"]
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r.secrets] == by_hand(r.text), r.text
    assert sum(len(r.secrets) for r in found) > 500


def test_further_rules_and_odd_tables(spark):
    # Made-up tokens of the right shape.
    rows = [(1, "a -----BEGIN RSA PRIVATE KEY-----"), (2, "ghp_" + "g1" * 18), (3, "xoxb-1234567890"), (4, "eyJ" + "a" * 12 + ".eyJ" + "b" * 12), (5, "GHP_ eyJ xoxb")]
    docs = spark.createDataFrame(rows, "id int, body string")
    found = {r.id: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(docs, "id", "body").collect()}
    assert found == {1: ["private_key"], 2: ["host_token"], 3: ["chat_token"], 4: ["web_token"], 5: []}
    assert secret_scan.find_secrets(docs.limit(0), "id", "body").count() == 0
    long = spark.createDataFrame([(1, "word " * 400_000 + "token=abcdefgh")], "id int, body string")
    assert [tuple(s) for s in secret_scan.find_secrets(long, "id", "body").first().secrets] == [("assign", 2_000_000, 2_000_014)]


@pytest.mark.parametrize("pattern, query", [
    ("abcd", [{frozenset(["abc", "bcd"])}]),
    ("ab?cd", [{frozenset(["abc", "bcd"]), frozenset(["acd"])}]),
    ("(?i)ABC[0-9]+defg", [{frozenset(["abc"])}, {frozenset(["def", "efg"])}]),
    ("(abc|xyz|xyzw)=.*", [{frozenset(["abc", "bc="]), frozenset(["xyz", "yz="]), frozenset(["xyz", "yzw", "zw="])}]),
    ("(abc|d)", []),
    ("[0-9a-f]{32,}", []),
    ("(abc)*x", []),
    ("é?abc", [{frozenset(["abc"])}]),
])
def test_trigram_queries(pattern, query):
    assert trigram_query(pattern) == query


def test_index_lists_the_trigrams_asked_for(spark):
    docs = spark.createDataFrame([(1, "ToKen"), (2, None), (3, "ok")], "id int, t string")
    index = secret_scan.trigram_index(docs, docs.id, docs.t, ["tok", "ken", "xyz"])
    assert sorted(map(tuple, index.collect())) == [("ken", 1), ("tok", 1)]
    assert Rule("a", "b").least == 0
