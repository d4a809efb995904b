import itertools
import os
import random

import numpy as np
import pytest

from arealens.llm import jobs, packing

SCHEMA = "doc_id long, text string, ids string, start int"


@pytest.fixture(scope="module")
def encoder():
    return packing.Encoder(jobs.ranks_file())


def test_word_by_word_encoding_equals_the_tokenizer(encoder):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    bits = [" ", "  ", "\n", "\t", "a", "The", "it's", "'", "é", "12", " ", "日本", "...", "?!", " \n x", "\x85", "<|endoftext|>", "<|endof"]
    texts = ["", " ", "a b", *("".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_cost_as_little_as_the_best_of_all_choices():
    draw = random.Random(3)
    for _ in range(200):
        steps = [draw.randint(1, 6) for _ in range(draw.randint(1, 8))]
        positions = [0, *itertools.accumulate(steps)]
        penalties = [0, *(draw.choice([0, 2, 9]) for _ in steps)]
        length, last = 8, len(steps)
        costs = []
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, last), k) for k in range(last)):
            cuts = [0, *inner, last]
            gaps = [positions[b] - positions[a] for a, b in itertools.pairwise(cuts)]
            if max(gaps) <= length:
                costs.append(sum(length - g for g in gaps) + sum(penalties[c] for c in cuts[1:]))
        assert packing.choose_cuts(positions, penalties, length)[-1][0] == min(costs)


def test_pieces_rebuild_every_document(spark, encoder, monkeypatch):
    rows = [(1, "One two three. Four five.", "x", 1), (2, None, None, None), (2, "", "x", 2), (None, "word " * 9000, "y", 3),
            (3, "same", "z", 4), (3, "same", "z", 4)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = packing.pack_documents(docs, jobs.ranks_file(), length=64).toPandas()
    sizes = found.groupby("sequence_id").length.sum()
    assert sizes.max() <= 64 and (sizes < 64).mean() < 0.2
    for _, pieces in found.groupby("sequence_id"):
        at = 0
        for p in pieces.sort_values("offset").itertuples():
            assert p.offset == at
            at += p.length
    ids = b"".join(found.sort_values(["sequence_id", "offset"]).ids.map(bytes))
    assert ids == b"".join(encoder.encode(r[1] or "") + b"\1\0\0\0" for r in rows)
    assert found.length.sum() == found[found.start == 0].doc_tokens.sum()


def test_long_streams_are_packed_in_stretches(encoder):
    stream = packing._Stream(encoder, 32, 0)
    total, packed = 0, []
    for i in range(40):
        stream.add(i, f"Number {i} has words. " * (i % 7 + 1))
        if stream.size > 100:
            packed.append(stream.pack(False))
            assert stream.size <= 32
    packed.append(stream.pack(True))
    lengths = {}
    for p in packed:
        for r, start, n, total in zip(p["row"], p["start"], p["length"], p["doc_tokens"]):
            assert start == lengths.get(r, 0)
            lengths[r] = start + n
    assert len(lengths) == 40


def test_short_sequences_cut_long_sentences(encoder):
    stream = packing._Stream(encoder, 16, 0)
    stream.add(0, "word " * 100)
    found = stream.pack(True)
    assert sum(found["length"]) == found["doc_tokens"][0] and max(found["length"]) <= 16


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs, jobs.ranks_file()).count() == 0
