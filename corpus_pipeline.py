"""Preparation of the ``documents`` table for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table
from tillwise.llm.decontamination import without_benchmark
from tillwise.llm.language import fit_languages, language_of
from tillwise.llm.mixing import mix_sources, rejoined, source_plan, word_sizes
from tillwise.llm.sharding import assign_shards, text_size
from tillwise.llm.simhash import one_of_each_group

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus' own labels teach."""
    models = fit_languages(docs)
    judged = docs.select(*COLUMNS, language_of(models, F.col("text")).alias("found"))
    return judged.where("found.accepted").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once; rows without an id take part."""
    return one_of_each_group(docs.select(*COLUMNS))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_benchmark(docs.select(*COLUMNS), table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights, in blocks of words.

    A document that is drawn whole keeps its exact text, once for each time it is drawn; of others each
    unbroken stretch of drawn blocks is a row.
    """
    parts = mix_sources(docs, source_plan(word_sizes(docs)), keep=["lang"])
    return rejoined(parts, keep=["lang"]).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row a shard of near-equal size and a slot in it."""
    return assign_shards(docs.select(*COLUMNS), text_size())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
