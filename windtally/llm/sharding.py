"""Splitting a dataset into shards of nearly equal size by sampled splitters.

A sample drawn with probability proportional to size shows where the sizes lie
in key order. Its quantiles cut the keys into ranges of about equal size,
several hundred per dataset. A range that turns out overfull is sampled and
cut again. Range by range, running totals give every record its exact place in
the whole order of sizes, and equal parts of that order become the shards.

The shards' sizes differ by little more than one record. Records are ordered by
group, so records of one group (copies of a text) go to the same shard, unless
the group is larger than a given share of a shard: then it is split like any
other stretch, and no task ever needs a whole group.

Null groups and keys are values of their own. Fully equal rows are told apart
by their place in the staged input, so even those can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.text import unit_interval
from windtally.session import stage

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 24
OVERFULL = 3
SPLIT_INTO = 6
SPLIT_SHARE = 0.005      # of a shard

Splitter = tuple[int, int]


def _range_number(splitters: list[Splitter]) -> Column:
    """How many splitters lie at or before a record, by binary search."""
    if not splitters:
        return F.lit(0)
    borders = F.expr("array({})".format(", ".join(
        f"named_struct('_group', {g}L, '_row', {r}L)" for g, r in splitters)))
    jumps = [1 << k for k in range(len(splitters).bit_length())][::-1]
    place = F.struct("_group", "_row")
    return F.aggregate(F.lit(jumps), F.lit(0), lambda at, jump: F.when(
        F.get(borders, at + jump - 1) <= place, at + jump).otherwise(at))


def _draw(seed: int) -> Column:
    """The smallest of these numbers belong to records drawn in proportion to their size."""
    return -F.ln(1 - unit_interval(seed, F.col("_group"), F.col("_row"))) / F.greatest("_size", F.lit(1))


def _splitters(rows: DataFrame, ranges: int) -> list[Splitter]:
    """Borders of about ``ranges`` ranges, none of them far over its share of the size.

    A range is overfull by what it holds beside its largest record.
    """
    # About twice as many records as wanted have so small a number, however many partitions there are.
    wanted, total = ranges * SAMPLES_PER_RANGE, rows.agg(F.sum(F.greatest("_size", F.lit(1)))).first()[0] or 1
    drawn = (rows.select("_group", "_row", _draw(0).alias("_draw")).where(F.col("_draw") <= 2 * wanted / total)
             .orderBy("_draw").limit(wanted))
    chosen = sorted((r["_group"], r["_row"]) for r in drawn.collect())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    seed = 0
    while True:
        seed += 1
        ranged = rows.withColumn("_range", _range_number(chosen))
        filled = ranged.groupBy("_range").agg(
            F.sum("_size").alias("size"), (F.sum("_size") - F.max("_size")).alias("spare")).collect()
        total = sum(r["size"] for r in filled)
        over = [r["_range"] for r in filled if r["spare"] * ranges > OVERFULL * total]
        if not over:
            return chosen
        nth = F.row_number().over(Window.partitionBy("_range").orderBy(_draw(seed), "_row"))
        more = ranged.where(F.col("_range").isin(over)).withColumn("_nth", nth).where(F.col("_nth") <= SPLIT_INTO)
        chosen = sorted({*chosen, *((r["_group"], r["_row"]) for r in more.select("_group", "_row").collect())})


def assign_shards(records: DataFrame, shards: int, size: Column, group: Column,
                  split_share: float = SPLIT_SHARE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the record's gapless number in its shard.

    Groups of more than ``split_share`` of a shard may be split, smaller ones stay together.

    The records are staged and sorted within ranges, so pass the columns that
    are needed: keys and sizes for a plan, whole records to write them out.
    """
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    staged = stage(records.select(
        F.struct(*columns).alias("_record"), size.cast("bigint").alias("_size"),
        F.xxhash64(group).alias("_group")), "shard-input")
    rows = stage(staged.withColumn("_row", F.xxhash64(F.monotonically_increasing_id())), "shard-rows")

    chosen = _splitters(rows, shards * RANGES_PER_SHARD)
    # A border inside a group stays only if the group spans several ranges.
    groups = [g for g, _ in chosen]
    chosen = sorted({(g, r) if groups.count(g) > 1 else (g, -(1 << 63)) for g, r in chosen})
    ranged = rows.withColumn("_range", _range_number(chosen))

    # One row per range, so these windows over all ranges are small.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("_range").agg(F.sum("_size").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"),
        F.sum("_total").over(Window.partitionBy()).alias("_all"))
    in_range = Window.partitionBy("_range").orderBy("_group", "_row")
    in_group = Window.partitionBy("_range", "_group")
    offset = F.sum("_size").over(in_range) - F.col("_size")
    placed = (ranged.withColumn("_offset", offset)
              .withColumns({"_start": F.min("_offset").over(in_group), "_held": F.sum("_size").over(in_group)})
              .join(F.broadcast(bases), "_range"))
    share = F.greatest(F.col("_all"), F.lit(1)) / shards
    at = F.col("_base") + F.when(F.col("_held") <= split_share * share, F.col("_start")).otherwise(F.col("_offset"))
    placed = stage(placed.select(
        "_record", "_range", "_group", "_row",
        F.least(F.floor(at / share), F.lit(shards - 1)).cast("int").alias("shard")), "shard-places")

    pieces = placed.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(
            Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_first"))
    in_piece = Window.partitionBy("_range", "shard").orderBy("_group", "_row")
    return (placed.withColumn("_nth", F.row_number().over(in_piece) - 1)
            .join(F.broadcast(pieces), ["shard", "_range"])
            .select("_record.*", "shard", (F.col("_first") + F.col("_nth")).cast("bigint").alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write assigned records as one folder per shard, each file in slot order."""
    (sharded.repartition("shard", F.floor(F.col("slot") / 100_000))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
