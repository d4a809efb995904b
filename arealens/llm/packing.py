"""Pack tokenised documents into sequences of a fixed length, in order, with little padding.

The documents of a task form one stream of token ids. A sequence is a window of the stream, and
dynamic programming chooses the cuts between windows: the best cost of a cut is the least, over
earlier cuts at most one sequence length before, of their cost plus the padding between, plus a
penalty if the cut truncates a document (small at the end of a sentence, larger inside one). Since
the padding is linear in the two positions, the earlier cuts wait in a monotone queue and the
stream is solved in linear time. The remainder at the end of a task's stream is cut into lengths
that are powers of two, which need no padding.

No shuffle is needed, and a task holds only its current stretch of the stream.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import column

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One token wherever a text holds it; its id follows those of the ranks file.
SPECIAL = "<|endoftext|>"
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 4
INSIDE_PENALTY = 16
WIDEST_GAP = 64
STRETCH = 1 << 20
CACHED = 200_000
_DOUBLED = re.compile(r" \s|\s ")


class Encoder(dict):
    """Token ids of texts under a byte-level BPE vocabulary, as little-endian 32-bit bytes.

    A token never spans from a non-blank into a blank, so a text without doubled blanks can be
    encoded word by word, each with the space before it; the dictionary keeps words already seen.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: max(ranks.values()) + 1})
        ends = np.zeros(max(ranks.values()) + 2, bool)
        ends[-1] = True
        for token, rank in ranks.items():
            ends[rank] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
        self.sentence_end = ends

    def _ids(self, text: str) -> bytes:
        ids = self._plain.encode(text, allowed_special="all") if SPECIAL in text else self._plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        out = self[word] = self._ids(" " + word)
        return out

    def encode(self, text: str) -> bytes:
        if _DOUBLED.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[tuple[int, int]]:
    """For every candidate cut, (cost, the cut before it) of the cheapest way to end a window there.

    ``positions`` ascend from 0 by steps of at most ``length``. The cost of a window is its padding
    plus the penalty of the cut at its end.
    """
    best = [(0, -1)]
    waiting = deque([(0, 0, 0)])  # (cost + position, position, index), ascending
    for at in range(1, len(positions)):
        here = positions[at]
        while waiting[0][1] < here - length:
            waiting.popleft()
        least, _, before = waiting[0]
        cost = least + length - here + penalties[at]
        best.append((cost, before))
        key = cost + here
        while waiting and waiting[-1][0] >= key:
            waiting.pop()
        waiting.append((key, here, at))
    return best


def _candidates(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, at most ``gap`` ids apart, and at which penalty."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[gap::gap] = INSIDE_PENALTY  # so that a long sentence can be cut too
    penalty[1:][sentence_end[np.minimum(ids, len(sentence_end) - 1)]] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[0] = 0
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def _powers(rest: int, length: int) -> list[int]:
    """``rest`` as one full window or as powers of two, the largest first."""
    return [length] if rest == length else [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


class _Stream:
    """The unpacked end of a task's stream: its ids and the documents they come from."""

    def __init__(self, encoder: Encoder, length: int, first_sequence: int):
        self.encoder, self.length, self.sequence = encoder, length, first_sequence
        self.parts: list[bytes] = []
        self.docs: list[tuple] = []  # (row, ids of the document before this part, ids in it, ids of the document)
        self.size = 0

    def add(self, row: int, text: str | None) -> None:
        part = self.encoder.encode(text or "") + np.array([END_OF_DOCUMENT], "<u4").tobytes()
        self.parts.append(part)
        self.docs.append((row, 0, len(part) // 4, len(part) // 4))
        self.size += len(part) // 4

    def pack(self, last: bool) -> dict[str, list]:
        """Pieces of all windows that are settled; with ``last``, of everything."""
        ids = np.frombuffer(b"".join(self.parts), "<u4")
        sizes = np.array([d[2] for d in self.docs], np.int64)
        ends = np.cumsum(sizes)
        at, penalties = _candidates(ids, ends, self.encoder.sentence_end, min(WIDEST_GAP, self.length))
        at_list = at.tolist()
        best = choose_cuts(at_list, penalties.tolist(), self.length)
        near = range(int(np.searchsorted(at, at[-1] - self.length)), len(at))
        k = min(near, key=lambda i: best[i][0] + at_list[i])
        done, cuts = at_list[k], []
        while k >= 0:
            cuts.append(at_list[k])
            k = best[k][1]
        cuts.reverse()
        if last:
            for part in _powers(len(ids) - done, self.length):
                cuts.append(cuts[-1] + part)
            done = len(ids)
        begins = ends - sizes
        marks = np.unique(np.concatenate([cuts, begins[begins < done]]))
        starts, stops = marks[:-1], marks[1:]
        doc, window = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right") - 1
        out = {"row": [self.docs[d][0] for d in doc], "start": [], "length": (stops - starts).tolist(),
               "ids": [ids[a:b].tobytes() for a, b in zip(starts, stops)], "doc_tokens": [self.docs[d][3] for d in doc],
               "sequence_id": (window + self.sequence).tolist(), "offset": (starts - np.array(cuts)[window]).tolist()}
        out["start"] = [self.docs[d][1] + int(a - begins[d]) for d, a in zip(doc, starts)]
        self.sequence += len(cuts) - 1
        split = int(np.searchsorted(ends, done, "right"))
        rest = self.docs[split:]
        if rest and begins[split] < done:
            row, before, size, total = rest[0]
            cut = done - int(begins[split])
            rest[0] = (row, before + cut, size - cut, total)
        self.parts, self.docs, self.size = [ids[done:].tobytes()], rest, len(ids) - done
        return out


def pack_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", length: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most ``length`` (a power of two) tokens.

    ``ranks_file`` is the byte-level BPE vocabulary as base64 tokens with their ranks; executors
    read it. Each document ends with id 1; a null text counts as empty. Returns one row for every
    piece of a document: the key, start (the document's ids before it), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset in the sequence. Each id
    lies in exactly one piece. Repeated rows are packed as often as they occur.
    """
    kind = docs.select(column(key)).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(Encoder(ranks_file), length, TaskContext.get().partitionId() << 36)
        keys: dict[int, object] = {}
        count, target = 0, None

        def emit(last: bool) -> pa.RecordBatch:
            found = stream.pack(last)
            rows = found.pop("row")
            arrays = [pa.array([keys[r] for r in rows], target)]
            arrays += [pa.array(v, pa.binary() if n == "ids" else pa.int64()) for n, v in found.items()]
            left = {d[0] for d in stream.docs}
            for r in [r for r in keys if r not in left]:
                del keys[r]
            return pa.RecordBatch.from_arrays(arrays, ["key", *found])

        for batch in batches:
            target = batch.schema.field(0).type
            for k, t in zip(batch.column(0), batch.column(1)):
                keys[count] = k.as_py()
                stream.add(count, t.as_py())
                count += 1
                if stream.size >= STRETCH:
                    yield emit(False)
        if stream.size:
            yield emit(True)

    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    out = docs.select(column(key).alias("key"), column(text).alias("text")).mapInArrow(pack, schema)
    return out.withColumnRenamed("key", key)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else column(c) for c in pieces.columns])
