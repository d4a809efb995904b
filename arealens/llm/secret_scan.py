"""Find secrets in texts with many regular expressions, each run only where it can match.

From every rule's expression follows which trigrams a match must hold: a Boolean query. An inverted index
lists the documents in which each of these trigrams occurs; merging the lists by document answers all queries, and
the expressions are then run on the documents left. Rules without any certain trigram are run on
every text.

Everything runs as Spark expressions. The index holds ids and trigrams, never texts, and only trigrams that
some rule asks for.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as regex
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import column, spare

MOST_STRINGS = 128


class Rule(NamedTuple):
    """A kind of secret: its expression, and how many characters a group of it needs to have."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
]

SPANS = "array<struct<start:int,end:int,value:string>>"


def _strings(item) -> set[str] | None:
    """All strings that a part of an expression can match, in lower case; None if they are many or not ASCII."""
    kind, value = item
    if kind is regex.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is regex.IN:
        return {chr(v).lower() for _, v in value} if all(k is regex.LITERAL and v < 128 for k, v in value) else None
    if kind is regex.SUBPATTERN:
        return _sequence(value[3])
    if kind is regex.BRANCH:
        parts = [_sequence(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (regex.MAX_REPEAT, regex.MIN_REPEAT) and value[1] == 1:
        part = _sequence(value[2])
        return part if value[0] or part is None else part | {""}
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        part = _strings(item)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What every match holds: of each set in the list, all trigrams of at least one member.

    Trigrams are in lower case. An empty list says that nothing is certain.
    """
    query, found = [], {""}
    for item in [*_parser.parse(pattern), None]:
        part = _strings(item) if item else None
        if part is not None and len(found) * len(part) <= MOST_STRINGS:
            found = {a + b for a, b in product(found, part)}
            continue
        needed = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in found}
        needed = {a for a in needed if not any(b < a for b in needed)}
        if frozenset() not in needed:
            query.append(needed)
        found = part or {""}
    return query


def trigram_index(docs: DataFrame, key: Column, text: Column, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each of the ``trigrams`` that a text holds in any case."""
    lower = docs.select(key.alias("key"), F.lower(text).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "key")


def _answers(query: list[set[frozenset[str]]], held: Column) -> Column:
    def every(trigrams):
        return reduce(and_, [F.array_contains(held, t) for t in sorted(trigrams)])

    return reduce(and_, [reduce(or_, [every(a) for a in sorted(part, key=sorted)]) for part in query])


def _matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in characters; the texts between the matches give their places."""
    pairs = F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(found, pair):
        start = found["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), none, add, lambda found: found["spans"])
    if rule.least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
    return spans


def _placed(spans: Column, place: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the column ``secrets``: kind, start and end (exclusive) of every match, in characters.

    They are ordered by start, then by the order of the rules. Matches of one rule don't overlap. ``key`` says how
    documents are told apart in the index; null or repeated keys only cost time. A null text has no secrets. A
    column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    of, may = spare(docs, "_of", "_may")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = sorted({t for query in queries.values() for part in query for trigrams in part for t in trigrams})
    keyed = docs.withColumn(of, F.xxhash64(column(key)))
    if asked:
        held = trigram_index(keyed, column(of), column(text), asked).groupBy("key").agg(F.collect_set("trigram").alias("held"))
        possible = F.array_compact(F.array(*[F.when(_answers(q, F.col("held")), F.lit(kind)) for kind, q in queries.items() if q]))
        candidates = held.select(F.col("key").alias(of), possible.alias(may)).where(F.size(may) > 0)
        keyed = keyed.join(candidates, of, "left")
    found = []
    for place, rule in enumerate(rules):
        here = F.array_contains(may, rule.kind) if queries[rule.kind] else column(text).rlike(rule.pattern)
        spans = F.when(here, _placed(_matches(column(text), rule), place, rule.kind))
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))
    ordered = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return keyed.select(*[column(c) for c in docs.columns], ordered.alias("secrets"))
