"""Releases, erasures, backfills and audits: their effect happens once, whatever is repeated."""

from __future__ import annotations

from compare import spark_rows
from pyspark.sql import functions as F

from windtally.plans import backfill, erasure
from windtally.sources.tables import log_batches, tracked_paths


def test_erasing_nobody_changes_nothing(spark, small, scratch):
    assert erasure.corrected_documents(log_batches(spark, small), []).isEmpty()


def test_backfill_is_the_same_for_any_handover(spark, small, scratch):
    batches = log_batches(spark, small)
    rules = tracked_paths(spark, small)
    low, middle = batches.select(F.min("source_ts_ms"), F.percentile_approx("source_ts_ms", 0.5)).first()
    batches.where("cursor % 2 = 0").write.parquet(f"{scratch}/feed/part-0")
    batches.where("cursor % 2 = 1 or cursor % 10 = 0").write.parquet(f"{scratch}/feed/part-1")
    totals = []
    for t in (low, middle):
        state = f"{scratch}/{t}"
        backfill.backfill(spark, state, batches, rules, t)
        backfill.run_live(spark, f"{scratch}/feed/*", f"{state}/checkpoint", state, rules, t, max_files_per_trigger=1)
        counts = backfill.read_counts(spark, state)
        once = spark_rows(counts)
        backfill.backfill(spark, state, batches, rules, t, run_id=1)
        assert spark_rows(backfill.read_counts(spark, state)) == once
        totals.append(spark_rows(counts, [*backfill.ROW, "hits"]))
        assert counts.where("backfilled_hits > 0").isEmpty() == (t == low)
    assert totals[0] == totals[1] and totals[0]
