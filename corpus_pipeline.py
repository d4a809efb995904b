"""Prepare a corpus for training: stages from raw documents to packed sequences.

Each stage takes (spark, docs, base) and returns the next one's documents; base is the folder of
the stored tables. Run from the command line: python corpus_pipeline.py BASE OUTPUT
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm import jobs, line_dedup, ngram_join, packing, source_mixing, toxicity
from arealens.llm.components import connected
from arealens.sources.tables import fresh_folder, materialize, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the toxicity network rejects."""
    return toxicity.score(docs, jobs.toxicity_model(spark, base)).where(F.col("score") < jobs.TOXIC).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out the lines that a source repeats over its documents; ``whole`` keeps the texts that lose some.

    The lines of a document with many edited copies look like boilerplate until the copies are gone.
    """
    cleaned = _measured(line_dedup.drop_boilerplate(docs.withColumn("whole", F.col("text"))))
    return cleaned.withColumn("whole", F.when(F.col("whole") != F.col("text"), F.col("whole")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the least id.

    Documents are near duplicates if their whole texts are or if what is left without boilerplate is;
    each is a search of its own, in which a document doesn't meet its own other text. A document with
    copies may have lost lines only because the copies repeat them, so it gets its whole text back. What is
    boilerplate is then counted anew over the whole texts of the documents kept, and taken out too.
    Rows equal in id and text count as one; documents without an id stay.
    """
    whole = F.coalesce("whole", "text")
    docs = docs.withColumn("row", F.struct("doc_id", F.xxhash64(whole).alias("hash")))
    named = docs.where("doc_id is not null")
    left, full = (
        materialize(ngram_join.near_duplicates(named.select("row", text.alias("text")), "row"), "near-duplicates") for text in (F.col("text"), whole))
    found = left.unionAll(full)
    # a document that is in different groups by its two texts makes them one
    links = found.groupBy("row").agg(F.min("component_id").alias("a"), F.max("component_id").alias("b")).where("a <> b")
    joined = connected(links.select("a", "b").distinct()).where("node <> component")
    first = found.select(F.col("component_id").alias("row")).distinct().join(joined, F.col("row") == F.col("node"), "left_anti")
    copied = found.where("row <> component_id").select(F.col("component_id").alias("row"), F.lit(True).alias("copied")).distinct()
    kept = named.join(first, "row", "left_semi").dropDuplicates(["row"]).join(copied, "row", "left")
    kept = kept.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    restored = {"text": F.when(F.col("copied"), whole).otherwise(F.col("text")), "whole": F.when(F.col("copied").isNull(), F.col("whole"))}
    kept = materialize(kept.withColumns(restored).drop("row", "copied"), "distinct-documents")
    return _measured(line_dedup.drop_boilerplate(kept.withColumn("whole", whole), counted="whole").drop("whole"))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat small sources until the mixture has its target weights; no document is lost.

    The rows are sorted into the order of the mixture, since packing joins neighbours.
    """
    order = ["mix_block", "mix_position"]
    return source_mixing.mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the documents into training sequences: pieces with their token ids."""
    return packing.pack_documents(docs, jobs.ranks_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read by the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(os.fspath(sys.argv[2]))
