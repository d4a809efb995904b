import glob
import random
from collections import Counter

import corpus_pipeline
import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(draw, lines):
    return [" ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) for _ in range(lines)]


def test_one_of_many_copies_keeps_its_text(spark):
    draw = random.Random(5)
    exact, edited = text(draw, 8), text(draw, 8)
    rows = [["Menu", *exact] for _ in range(60)]
    for i in range(60):  # one line of each copy has another last word
        copy = list(edited)
        copy[i % 8] = copy[i % 8].rsplit(" ", 1)[0] + f" e{i}"
        rows.append(["Menu", *copy])
    rows += [["Menu", *text(draw, 8)] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(r), "en", "s", 0) for i, r in enumerate(rows)], SCHEMA)
    cleaned = corpus_pipeline.without_boilerplate(spark, docs, "")
    out = {r.doc_id: r for r in corpus_pipeline.without_near_duplicates(spark, cleaned, "").collect()}
    assert sorted(out) == [0, 60, *range(120, 180)]
    assert all(out[i].text == "\n".join(rows[i][1:]) and out[i].n_chars == len(out[i].text) for i in out)
    assert set(out[0].asDict()) == set(docs.columns)


def test_lines_taken_out_stay_out_of_documents_without_copies(spark):
    draw = random.Random(7)
    rest = ["\n".join(text(draw, 8)) for _ in range(3)]
    rows = [(0, rest[0], "en", "s", 0, "Menu\n" + rest[0]), (1, rest[1], "en", "s", 0, None), (None, rest[2], "en", "s", 0, "Menu\n" + rest[2])]
    docs = spark.createDataFrame(rows, SCHEMA + ", whole string")
    out = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in out) == sorted(rest) and all(r.n_chars == len(r.text) for r in out)


def test_neighbours_in_the_mixture_come_from_all_sources(spark, scratch_dir):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, text(draw, 1)[0], "en", f"s{i % 4}", 0) for i in range(4000)], SCHEMA)
    corpus_pipeline.mixed(spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
    files = [pq.read_table(f)["source"].to_pylist() for f in sorted(glob.glob(f"{scratch_dir}/mixed/*.parquet"))]
    assert sum(map(len, files)) == 4000
    for sources in files:
        for i in range(0, len(sources) - 39, 40):
            assert all(8 <= n <= 12 for n in Counter(sources[i : i + 40]).values()) and len(set(sources[i : i + 40])) == 4
