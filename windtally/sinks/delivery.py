"""Sending messages so that a retry after a failure repeats none and leaves none out.

A journal, a Parquet table, records the id of every message sent. Messages go
out in rounds, and a round's ids are in the journal before the next one starts.
Within a round each task's ids are recorded as soon as the task ends, even if the
round fails. A retry sends what the journal lacks.

What stays open: if a task fails after it has sent some of its messages and
before their ids are recorded, a retry sends those again. More rounds make that
stretch shorter. A receiver that must rule it out can drop known message ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.session import read_or_empty

ROUNDS = 16
# Files of a finished task become part of the table at once, not when all tasks have ended.
RECORD_TASKS_AT_ONCE = ("mapreduce.fileoutputcommitter.algorithm.version", "2")


def total_message_id(window_start: Column, user: Column) -> Column:
    """The same id for the same window and user in every run; a missing user is none of the names."""
    return F.sha2(F.to_json(F.struct(F.unix_millis(window_start).alias("w"), user.alias("u"))), 256)


def round_of(message_id: Column, rounds: int = ROUNDS) -> Column:
    """The round in which a message is sent."""
    return F.pmod(F.xxhash64(message_id), F.lit(rounds))


def deliver_once(messages: DataFrame, journal: str, send: Callable[[list[dict]], None], rounds: int = ROUNDS) -> None:
    """Send every message (a row with a unique ``message_id``) that ``journal`` does not list.

    ``send`` runs in the tasks and gets some rows at a time.
    """
    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                send(batch.to_pylist())
                yield batch.select(["message_id"])

    for part in range(rounds):
        sent = read_or_empty(messages.sparkSession, journal, "message_id string")
        due = messages.where(round_of(F.col("message_id"), rounds) == part).join(sent, "message_id", "left_anti")
        due.mapInArrow(pass_on, "message_id string").write.mode("append").option(*RECORD_TASKS_AT_ONCE).parquet(journal)
