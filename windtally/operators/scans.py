"""Ordered scans (running totals, previous row) without one task per key.

A window partitioned only by a key puts every row of that key in one task,
and one key (a shard, a consumer group) may hold a large share of all rows.
These scans cut the rows of large keys into contiguous blocks of an ordering
column, summarise every block with an aggregation, carry the summaries
across blocks with a small window over one row per block, and finish inside
each block. Blocks are cut at quantiles, so gaps and bursts in the ordering
column do not matter. No task holds more than one block of rows, and the
per-key window only sees one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 16
BLOCKS = 1024  # of a key with more rows than that


def count_at_most(borders: Column, value: Column, most: int) -> Column:
    """How many of the sorted ``borders``, ``most`` at the most, are at most ``value``."""
    jumps = F.lit([1 << k for k in range(most.bit_length())][::-1])
    return F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(
        F.get(borders, at + jump - 1) <= value, at + jump).otherwise(at))


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null being equal to null."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same, how).drop(*[f"_right_{k}" for k in keys])


def with_blocks(df: DataFrame, keys: Sequence[str], order: str,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``_block``: the contiguous range of ``order`` a row falls in, per key.

    Keys of up to ``rows_per_block`` rows are one block. Rows with equal
    ``order`` share a block.
    """
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > rows_per_block).drop("_n")
    shares = [k / BLOCKS for k in range(1, BLOCKS)]
    borders = join_keys(df.select(*keys, order), large, keys).groupBy(*keys).agg(
        F.percentile_approx(order, shares, 2 * BLOCKS).alias("_borders"))
    block = F.coalesce(count_at_most(F.col("_borders"), F.col(order), BLOCKS - 1), F.lit(0))
    return join_keys(df, borders, keys, "left").withColumn("_block", block).drop("_borders")


def totals_before(df: DataFrame, keys: Sequence[str], order: str,
                  sums: Mapping[str, str] | None = None, maxima: Mapping[str, str] | None = None,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add sums and maxima over all rows of a key with a smaller ``order``.

    ``sums`` and ``maxima`` map new columns to the columns they summarise;
    they are null where no earlier row has a value. ``order`` is an integer
    column. ``df`` is read several times: stage it if it is costly.
    """
    totals = {**{name: (F.sum, c) for name, c in (sums or {}).items()},
              **{name: (F.max, c) for name, c in (maxima or {}).items()}}
    blocked = with_blocks(df, keys, order, rows_per_block)
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*keys, "_block").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(*keys, "_block").agg(*[
        total(c).alias(f"_in_{name}") for name, (total, c) in totals.items()])
    carried = blocks.select(*keys, "_block", *[
        total(f"_in_{name}").over(earlier_blocks).alias(f"_pre_{name}")
        for name, (total, _) in totals.items()])
    scanned = join_keys(blocked, carried, [*keys, "_block"])
    for name, (total, c) in totals.items():
        before, own = F.col(f"_pre_{name}"), total(c).over(earlier_rows)
        both = F.coalesce(before + own, before, own) if total is F.sum else F.greatest(before, own)
        scanned = scanned.withColumn(name, both)
    return scanned.drop("_block", *[f"_pre_{name}" for name in totals])


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str,
                before: str, after: str,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add the maximum of ``value`` over rows with a smaller ``order``
    (``before``), and with the row itself (``after``), per key; nulls are skipped."""
    scanned = totals_before(df, keys, order, maxima={before: value},
                            rows_per_block=rows_per_block)
    return scanned.withColumn(after, F.greatest(F.col(before), F.col(value)))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str,
                   value: str, out: str,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``out``: ``value`` of the previous row per key in (``order``, ``tiebreak``).

    Rows with equal ``order`` fall in one block, so ``tiebreak`` only needs
    to order rows inside a block. The first row of a block takes the last
    value of the nearest earlier block.
    """
    blocked = with_blocks(df, keys, order, rows_per_block)
    last = blocked.groupBy(*keys, "_block").agg(
        F.max_by(value, F.struct(order, tiebreak)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_block")
    carried = last.select(*keys, "_block", F.lag("_last").over(earlier).alias("_carry"))
    in_block = Window.partitionBy(*keys, "_block").orderBy(order, tiebreak)
    first_in_block = F.row_number().over(in_block) == 1
    scanned = join_keys(blocked, carried, [*keys, "_block"]).withColumn(
        out, F.when(first_in_block, F.col("_carry")).otherwise(F.lag(value).over(in_block)))
    return scanned.drop("_carry", "_block")
