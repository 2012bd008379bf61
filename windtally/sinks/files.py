"""File sinks: tables, topic-style messages, bulk-index files and audit lines.

Every writer takes the destination as an argument and writes with Spark's
own data sources, so each task writes its own part file and a failed task is
retried without duplicating output (the commit protocol keeps only the
attempt that succeeded).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.formats import DEFAULT_INDEX, bulk_action


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                partition_by: Iterable[str] | None = None) -> None:
    """Write ``df`` as a Parquet table (optionally partitioned)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_messages(df: DataFrame, target: str, column: str = "value",
                   mode: str = "overwrite") -> None:
    """Write one unkeyed text message per row (a topic stand-in)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(target)


def bulk_lines(docs: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """Action and document line pairs for the search index's bulk interface."""
    return docs.select(
        "doc_id",
        bulk_action(index, F.col("doc_id")).alias("action"),
        "document",
    )


def write_bulk_file(docs: DataFrame, target: str, index: str = DEFAULT_INDEX,
                    mode: str = "overwrite") -> None:
    """Write newline-delimited bulk files: each action line before its document.

    Ids are deterministic, so loading the files twice leaves one document
    per id.
    """
    lines = bulk_lines(docs, index).select(
        F.concat_ws("\n", F.col("action"), F.col("document")).alias("value"))
    lines.write.mode(mode).text(target)


def write_audit_lines(audit: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write the audit line of every fired window as text."""
    audit.select(F.col("line").alias("value")).write.mode(mode).text(target)


def post_bulk(docs: DataFrame, send: Callable[[str], None], index: str = DEFAULT_INDEX,
              chunk_size: int = 500) -> None:
    """Send documents to a search index in bulk requests, from the executors.

    ``send`` receives one newline-delimited bulk body per chunk (for example
    an HTTP POST to the index's bulk endpoint). Each partition sends its own
    chunks; a retried task re-sends the same ids, which overwrite.
    """
    lines = bulk_lines(docs, index)

    def send_partition(rows):
        body: list[str] = []
        for row in rows:
            body.append(row["action"])
            body.append(row["document"])
            if len(body) >= 2 * chunk_size:
                send("\n".join(body) + "\n")
                body = []
        if body:
            send("\n".join(body) + "\n")

    lines.foreachPartition(send_partition)


def publish_to_topic(df: DataFrame, brokers: str, topic: str, column: str = "value") -> None:
    """Publish one unkeyed string message per row to a Kafka topic.

    Needs Spark's Kafka connector on the classpath; delivery is at least once.
    """
    (df.select(F.col(column).cast("string").alias("value"))
       .write.format("kafka")
       .option("kafka.bootstrap.servers", brokers)
       .option("topic", topic)
       .save())
