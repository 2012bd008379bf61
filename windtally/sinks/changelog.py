"""A key-upserted table kept as one folder of changed rows per micro-batch.

Without a transactional table format, an upsert target is stored as a change
log: every micro-batch writes the rows it changed to ``<target>/epoch=N``
(overwriting that folder, so a retried batch replaces its own output and
nothing is applied twice). Reading takes, per key, the row of the highest
epoch. Each micro-batch writes only what changed, however large the table
grows.

Spark numbers the micro-batches of every checkpoint from 0. A job with a new
checkpoint, such as a replay, therefore gets a run number of its own, kept
with the checkpoint, and its epochs come after those of all earlier runs: it
overwrites the rows it recounts and leaves the others alone.

Now and then the log is folded: the latest row of every key goes into one
folder, and from then on only that folder and later ones are read. This counts
the folders of all runs, so that jobs which run for a few micro-batches at a
time fold too. A job deletes the folded folders that it has written itself. Those
of earlier runs are only left unread; a retention rule of the storage may clear them.

:func:`amend` puts corrections after all changes so far and before those of the
next micro-batch, so a job that goes on afterwards still has the last word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from windtally.session import discard, read_or_empty, stored_bytes

EPOCH = "epoch"
RUN_STEP = 1 << 40  # epochs of one run
BATCH_STEP = 1 << 10  # from one micro-batch to the next; corrections and folds take the numbers between
FOLD_AFTER = 64
SORTED_AT_ONCE = 32 << 20  # bytes of stored changes that one task sorts


def write_changes(changes: DataFrame, target: str, epoch_id: int) -> None:
    """Store the rows changed by one micro-batch (idempotent per epoch)."""
    changes.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{EPOCH}={int(epoch_id)}")


def read_latest(spark: SparkSession, target: str, key: Sequence[str],
                schema: str | StructType | None = None) -> DataFrame:
    """The current table: per key, the row written by the latest epoch."""
    log = read_log(spark, target, schema or spark.read.parquet(target).schema)
    return latest(_spread(log, target, key), key)


def _spread(log: DataFrame, target: str, key: Sequence[str]) -> DataFrame:
    """Changes by key, in as many parts as the table's size asks for.

    Whole rows are sorted to find the latest, so a part must not grow with the table.
    """
    return log.repartition(max(1, ceil(stored_bytes(log.sparkSession, target) / SORTED_AT_ONCE)), *key)


def _folds(target: str) -> str:
    return f"{target.rstrip('/')}-folds"


def read_log(spark: SparkSession, target: str, schema: str | StructType) -> DataFrame:
    """All changes that still count: those of the newest fold and later ones."""
    folded = read_or_empty(spark, _folds(target), f"{EPOCH} bigint").agg(F.max(EPOCH)).first()[0]
    log = read_or_empty(spark, target, schema)
    return log if folded is None else log.where(F.col(EPOCH) >= folded)


def fold(spark: SparkSession, target: str, key: Sequence[str], before: int,
         at_least: int | None = None) -> bool:
    """Fold all changes earlier than epoch ``before`` if there are ``at_least`` so many epochs.

    The fold takes the number below ``before``, a micro-batch's. It is noted once it is
    complete; if the job stops earlier, the folded epochs are still read.
    """
    # The epoch column comes from the folder names, so the files' own schema will do.
    schema = spark.read.parquet(target).schema
    log = read_log(spark, target, schema).where(F.col(EPOCH) < before)
    epochs = log.select(EPOCH).distinct().count()
    if epochs < (FOLD_AFTER if at_least is None else at_least):
        return False
    write_changes(latest(_spread(log, target, key), key), target, before - 1)
    spark.range(1).select(F.lit(before - 1).cast("bigint").alias(EPOCH)).write.mode("append").parquet(_folds(target))
    return True


def latest(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the values of the latest epoch in a change log.

    A change without any value deletes its key.
    """
    values = [c for c in log.columns if c not in (*key, EPOCH)]
    if not values:
        return log.select(*key).distinct()
    newest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("v")
    kept = reduce(or_, [F.col("v")[c].isNotNull() for c in values])
    return log.groupBy(*key).agg(newest).where(kept).select(*key, *[F.col("v")[c].alias(c) for c in values])


def amend(changes: DataFrame, target: str) -> None:
    """Correct rows of a table outside its job. The changes may depend on the table."""
    known = read_or_empty(changes.sparkSession, target, f"{EPOCH} bigint")
    write_changes(changes, target, (known.agg(F.max(EPOCH)).first()[0] or 0) + 1)


def run_number(spark: SparkSession, target: str, checkpoint: str) -> int:
    """The run of a job: that of its checkpoint, or one after all runs in ``target``."""
    note = f"{checkpoint.rstrip('/')}/changelog-run"
    known = read_or_empty(spark, note, "run bigint").first()
    if known:
        return known["run"]
    last = read_or_empty(spark, target, f"{EPOCH} bigint").agg(F.max(EPOCH)).first()[0]
    run = 0 if last is None else last // RUN_STEP + 1
    spark.range(1).select(F.lit(run).cast("bigint").alias("run")).write.mode("overwrite").parquet(note)
    return run


class ChangeWriter:
    """A ``foreachBatch`` function that writes each micro-batch's rows as changes.

    ``prepare`` maps the micro-batch first (for example to render documents);
    ``deliver`` receives the written rows, to send them on. A retried
    micro-batch is delivered again, so the receiver should overwrite by key.
    Without a ``checkpoint`` the target is state of one run.
    """

    def __init__(self, target: str, checkpoint: str | None, key: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 deliver: Callable[[DataFrame], None] | None = None):
        self.target, self.checkpoint, self.key = target.rstrip("/"), checkpoint, key
        self.prepare, self.deliver = prepare, deliver
        self.first = 0 if checkpoint is None else None
        self.since_look = FOLD_AFTER  # micro-batches since the log was last looked through
        self.written: set[int] = set()  # epochs of this process that are not folded

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self.first is None:
            self.first = RUN_STEP * run_number(spark, self.target, self.checkpoint)
        epoch = self.first + BATCH_STEP * epoch_id
        write_changes(self.prepare(batch) if self.prepare else batch, self.target, epoch)
        if self.deliver is not None:
            self.deliver(spark.read.parquet(f"{self.target}/{EPOCH}={epoch}"))
        self.since_look += 1
        if self.since_look >= FOLD_AFTER:
            self._fold(spark, epoch)
        self.written.add(epoch)

    def _fold(self, spark: SparkSession, epoch: int) -> None:
        """Fold what earlier micro-batches wrote: Spark has committed them and
        writes none of them again. ``batch`` may read them, so it comes first."""
        self.since_look = 0
        if fold(spark, self.target, self.key, epoch):
            for old in self.written:
                discard(spark, f"{self.target}/{EPOCH}={old}")
            self.written = {epoch - 1}
