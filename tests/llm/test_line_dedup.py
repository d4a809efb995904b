from collections import Counter, defaultdict

from arealens.llm import line_dedup

SCHEMA = "doc_id long, source string, text string, _lines string, pages int"


def brute(rows, ratio, least):
    pages, holding = Counter(r[1] for r in rows), defaultdict(set)
    for i, r in enumerate(rows):
        for line in (r[2] or "").split("\n"):
            if line.strip(" "):
                holding[r[1], line.strip(" ")].add(i)
    bad = {k for k, v in holding.items() if len(v) >= least and len(v) > ratio * pages[k[0]]}
    return sorted((r[0], None if r[2] is None else "\n".join(x for x in r[2].split("\n") if (r[1], x.strip(" ")) not in bad)) for r in rows)


def table():
    rows = [(i, "s" if i % 3 else "t", f"Menu\nown {i}\n\n Menu \ntail {i % 9}", "x", i) for i in range(60)]
    rows += [(100 + i, None, "Notice\n" + "line\n" * i, None, None) for i in range(8)]
    return rows + [(200, "s", None, None, None), (201, "s", "", None, None), (202, "new", "Menu\nalone", None, None), (0, *rows[0][1:])]


def test_equals_counting_by_hand(spark):
    rows = table()
    out = line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.2, min_pages=4, removed="gone")
    assert out.columns == ["doc_id", "source", "text", "_lines", "pages", "gone"]
    assert sorted((r.doc_id, r.text) for r in out.collect()) == brute(rows, 0.2, 4)
    assert {r.gone for r in out.collect() if r.doc_id in (200, 201, 202)} == {0}


def test_salted_join_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
    rows = table()
    out = line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.2, min_pages=4).collect()
    assert sorted((r.doc_id, r.text) for r in out) == brute(rows, 0.2, 4)


def test_empty_table(spark):
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_a_page_count_once(spark):
    rows = [(i, "s", "Menu\nfirst\nsecond" if i < 40 else f"Menu\nown {i}", None, None) for i in range(100)]
    out = line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.text for r in out if r.doc_id < 40} == {"first\nsecond"}
    assert {r.text for r in out if r.doc_id >= 40} == {f"own {i}" for i in range(40, 100)}
