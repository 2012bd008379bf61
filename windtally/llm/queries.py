"""The training-data operators applied to whole landed tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm import chat, mixing, nearest, packing, pieces, quality, repeats, sharding, simhash, urls, whitening

SHARDS = 24
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Hosts and paths that a crawl leaves out or keeps; the longest fitting rule decides.
CRAWL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed Parquet table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The SentencePiece vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return pieces.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    judged = urls.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), spark.sql(CRAWL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def formatted_digests(chats: DataFrame) -> DataFrame:
    """Size and digests of formatted conversations, read back from the formatted text."""
    read = (chats.withColumn("_text", chat.formatted(F.col("segments")))
            .withColumn("_trained", chat.trained_text(F.col("segments")))
            .withColumn("_read", chat.parse(F.col("_text"))))
    spoken = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_read").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("_trained").cast("bigint").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        F.length("_text").cast("bigint").alias("formatted_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot for every document, shards being of equal size in bytes."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text") + 8, F.lit(8)).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("copies"))
    placed = sharding.assign_shards(docs, SHARDS, F.col("size"), F.col("copies"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, decoded again to show that it is lossless."""
    words = vocabulary()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = docs.withColumn("pieces", pieces.encode(F.col("text"), F.col("doc_id"), words))
    return coded.withColumn("_read", pieces.decode(F.col("pieces"), words)).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("_read", 256).alias("decoded_sha256"),
        F.col("_read").eqNullSafe(F.col("text")).alias("lossless"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics have balanced token shares."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.mix(docs, mixing.corpus_dimensions(), mixing.estimated_tokens(F.col("text"))).select("doc_id", "mix.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses with passages that occur earlier, and a digest of what stays."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                      "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = quality.judge_documents(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                     table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "quality.*")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading uncorrelated components of every embedding, and how well they fit."""
    rows, fitted = whitening.whiten(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    error = whitening.identity_error(rows, "whitened", len(fitted.variances))
    shares = F.lit([float(v / fitted.total_variance) for v in fitted.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))


def _crc32(ids: np.ndarray, borders: np.ndarray) -> pa.Array:
    """CRC-32 of each piece's ids as little-endian unsigned 32-bit numbers."""
    values = ids.astype("<u4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(borders[:-1], borders[1:])], pa.int64())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of one length."""
    cut = packing.pieces(table(spark, tables_dir, "documents").select("doc_id", "text"), "text",
                         os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep=_crc32, kept="ids_crc32 bigint")
    return packing.pack(cut).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
