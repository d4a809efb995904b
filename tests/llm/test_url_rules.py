import itertools
import random

import pytest

from arealens.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("allow", "a.org", "/x/1")]
SCHEMA = "page_id long, url string, verdict string, token string"


def test_longest_rule_wins_and_odd_urls_are_empty(spark):
    urls = ["http://A.org/x/2?q", "https://m.a.org/x/12#t", "http://ba.org/x/", "http://a.org", "a.org/x/", None, "", "x://É.Org/\n/y?z"]
    rows = [(i, u, "old", "t") for i, u in enumerate(urls)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.org", "/x/2", "a.org/x/"), ("m.a.org", "/x/12", "a.org/x/1"), ("ba.org", "/x/", "org/"), ("a.org", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("É.org", "/\n/y", "org/")]
    assert [r.verdict for r in found][:3] == ["block", "allow", "allow"] and all(r.token == "t" for r in found)


def test_mined_rules_decide_the_others(spark):
    rows = [(i, f"http://a.org/x/{'ads' if i % 2 else 'news'}/{i}" if i % 4 < 2 else f"http://b.net/{'ads' if i % 2 else 'news'}/{i}", None, None)
            for i in range(200)]
    rules = [("block", "a.org", "/x/ads"), ("allow", "a.org", "/x/news")]
    found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), rules, default="none").collect()
    assert {(("ads" in r.url), r.verdict) for r in found} == {(True, "block"), (False, "allow")}
    assert len(found) == 200


def test_mined_rules_are_all_that_counting_finds(spark):
    draw = random.Random(4)
    rows = [([t for t in "abcdef" if draw.random() < (0.6 if t < "d" else 0.2)], draw.choice(["allow", "block", "block"]), draw.randint(1, 3)) for _ in range(60)]
    rows = [(t + ["z"] * ("a" in t), v, n) for t, v, n in {(tuple(t), v): (t, v, n) for t, v, n in rows}.values()]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string, urls long")
    items = url_rules.frequent_items(labelled, 0.1)
    assert {r.token: r["item"] for r in items.collect()} == {"a": "a", "z": "a"} | {t: t for t in "bcdef"}
    found = {(tuple(r.needs), r.verdict): r.confidence for r in url_rules.mine(labelled, items, 0.1, 0.6).collect()}
    total, expected = sum(n for *_, n in rows), {}
    for size in range(1, 7):
        for needs in itertools.combinations("abcdef", size):
            fits = [(v, n) for t, v, n in rows if set(needs) <= set(t)]
            for verdict in ("allow", "block"):
                both = sum(n for v, n in fits if v == verdict)
                if both >= 0.1 * total and both >= 0.6 * sum(n for _, n in fits):
                    expected[needs, verdict] = pytest.approx(both / sum(n for _, n in fits))
    assert found == expected


def test_many_parameters_that_go_together_are_one_item(spark):
    form = "&".join(f"field{i}=1" for i in range(30))
    rows = [(i, f"http://{'a.org/x' if i % 2 else 'b.net/y'}/{i}?{form}" if i % 3 else "http://b.net/y/", None, None) for i in range(400)]
    found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), [("block", "a.org", "/x/")], default="none").collect()
    assert {("?" in r.url, r.verdict) for r in found} == {(True, "block"), (False, "none")}


def test_empty_table(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
