import math

from arealens.llm.source_mixing import mix_sources, mixture

SCHEMA = "doc_id long, source string, text string, _key string, mix_pass int"


def corpus(spark, sizes):
    rows = [(i, s, "w " * (3 + i % 5), "k", 9) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exponent_meets_the_entropy(spark):
    docs = corpus(spark, {"a": 400, "b": 40, "c": 30})
    found = mixture(docs, entropy=0.7, most_repeats=50)
    w = [r.weight for r in found.sources.collect()]
    assert abs(sum(w) - 1) < 1e-9
    assert abs(-sum(x * math.log(x) for x in w) / math.log(3) - 0.7) < 1e-4


def test_repeats_stop_at_the_limit(spark):
    found = mixture(corpus(spark, {"a": 400, "b": 40, "c": 10}), entropy=1.0, most_repeats=3)
    assert abs(max(r.repeats for r in found.sources.collect()) - 3) < 1e-3


def test_rows_follow_the_weights_and_no_document_is_lost(spark):
    docs = corpus(spark, {"a": 6000, "b": 500, "c": 100})
    plan = {r.source: r for r in mixture(docs, entropy=0.8).sources.collect()}
    rows = mix_sources(docs, entropy=0.8, block_tokens=4000).toPandas()
    assert rows[["source", "doc_id"]].drop_duplicates().shape[0] == 6600
    for source, part in rows.groupby("source"):
        assert abs(part.mix_tokens.sum() - plan[source].tokens * plan[source].repeats) <= 7
        assert not part.duplicated(["doc_id", "mix_pass"]).any()
        blocks = part.groupby("mix_block").mix_tokens.sum()
        assert blocks.max() - blocks.min() <= 14, source
    assert (rows._key == "k").all()


def test_equal_sources_stay_as_they_are(spark):
    docs = corpus(spark, {"a": 20, "b": 20})
    assert mix_sources(docs).count() == 40


def test_nulls_empty_texts_and_repeats(spark):
    rows = [(1, None, "a b", None, None), (1, None, "a b", None, None), (2, "x", None, None, None), (3, "y", "", None, None)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "source", "mix_tokens").collect()
    assert sorted((r.doc_id, r.source, r.mix_tokens) for r in found if r.source) == [(2, "x", 0), (3, "y", 0)]
    assert len(found) == 4
    assert mix_sources(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
