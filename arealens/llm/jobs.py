"""The corpus jobs over stored tables: each takes (spark, folder of the tables) and returns a result.

The operators beside this module take DataFrames and parameters; here they get their tables and
production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from . import hilbert_neighbours, line_dedup, ngram_join, packing, periodic_runs, phrase_mining, quality_forest, secret_scan, source_mixing, suffix_dedup, suffix_tree_lm, toxicity, url_rules


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), ranks_file())
    return packing.piece_digests(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its passes and places in the mixture of sources."""
    return source_mixing.mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "source", "mix_tokens", "mix_pass", "mix_block", "mix_position")


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that their source repeats, and how many lines went."""
    return line_dedup.drop_boilerplate(read_table(spark, base, "documents"), removed="n_removed_lines")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of every document: five-word runs, similarity of 0.75 or more."""
    return ngram_join.near_duplicates(read_table(spark, base, "documents"))


TOXIC = 0.7


def toxicity_model(spark: SparkSession, base: str) -> toxicity.Model:
    """The network trained on the labelled documents that are not held out."""
    labels = read_table(spark, base, "labels").select("doc_id", "toxic").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.fit(toxicity.training_rows(read_table(spark, base, "documents"), labels))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of the training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, base))
    return scored.select("doc_id", F.coalesce(toxicity.held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "confidence")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Rule statistics of every document, the base rules' verdict and the forest's."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    stats = materialize(quality_forest.with_counts(docs), "text-counts")
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    judged = quality_forest.judge(stats, quality_forest.fit(stats.join(labels, "doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~F.col("unusual")).alias("kept"), "anomaly")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return hilbert_neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out.alias("held_out"))
    tree, vocabulary = suffix_tree_lm.learn(docs.where(~F.col("held_out")))
    return suffix_tree_lm.score(docs, tree, vocabulary).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", F.col("lm_score").alias("score"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere too."""
    found = suffix_dedup.remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")



def repetition_report(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, how many there are, and digests of the runs and the collapsed text.

    A run is the stronger the more periods it holds; of equal ones, the first counts. Documents without runs have
    nulls there.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("weak"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(ranked).alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


BASE_SECRETS = ["assign", "access", "hex"]


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: how many of the base kinds, where all are, and a digest of the base kinds' places."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_base = F.filter("secrets", lambda s: s["kind"].isin(BASE_SECRETS))
    return found.select("doc_id", *[_of_kind(kind).alias(f"n_{kind}") for kind in BASE_SECRETS],
                        F.sha2(places(of_base), 256).alias("base_sha256"), places("secrets").alias("spans"))


def _of_kind(kind: str):
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrase_mining.mine_phrases(read_table(spark, base, "documents"), "lang")
