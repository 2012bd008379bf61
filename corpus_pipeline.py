"""Corpus preparation: from landed documents to sampled vocabulary pieces.

Each stage is a function of (spark, docs, tables_dir) that works on all the
documents its predecessor kept. ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm import mixing, pieces, quality, repeats, simhash
from windtally.llm.queries import table, vocabulary
from windtally.session import stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the learned decision list."""
    return quality.keep_good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document or earlier in the same one."""
    # Their length changes with the cut. Dropped before, it does not keep texts from being shuffled once.
    cut = repeats.without_repeats(docs.drop("n_chars"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have balanced token shares."""
    return mixing.mix(docs, mixing.corpus_dimensions(), mixing.estimated_tokens(F.col("text")), out="_mix").drop("_mix")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document."""
    return docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), F.col("doc_id"), vocabulary())
                       .alias("pieces"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", balance_sources),
    ("vocabulary pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
