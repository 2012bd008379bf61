"""Mixing a corpus to target token shares along several dimensions at once.

Iterative proportional fitting ("raking") works on one row per combination of
source, language and topic: scale all weights of a source so that its tokens
meet the target, then those of a language, then of a topic, and repeat until
all targets hold together. The weights become sampling probabilities, and a
document stays if a repeatable random number of its key lies below its own.

Targets are given as shares per value, or follow from the data: a value with
T tokens is due T to the power ``flatten``, which lifts small ones and dampens
a dominant one. The combinations are aggregated before anything is shuffled,
so a source with a third of all documents costs no more than any other.

A null value of a dimension is a value of its own. Documents without tokens
take part with probability one at most, like the others of their combination.
Repeated rows share their fate; an empty table gives an empty table.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.text import bind, unit_interval, utf8_bytes
from windtally.session import stage

SWEEPS_PER_ROUND = 4
STANDSTILL = 1e-3  # change of the gap in a round, as a share of it, that counts as none
BYTES_PER_TOKEN = 4
SCALES = 64
FACTOR_PRECISION = 1e-6  # of the common factor's logarithm

# Topics by strings that give them away, in lower case and tried in this order.
TOPIC_WORDS = {
    "legal": ("license", "licence", "copyright", "all rights reserved", "warranty"),
    "web": ("http://", "https://", "www."),
    "contact": ("@", "phone", "telephone"),
}


def topic(text: Column, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS) -> Column:
    """The first topic one of whose strings occurs in the text, else ``general``."""
    def first(lowered: Column) -> Column:
        found = F.when(lowered.isNull(), F.lit("general"))
        for name, strings in topic_words.items():
            for string in strings:
                found = found.when(lowered.contains(string), F.lit(name))
        return found.otherwise(F.lit("general"))

    return bind(F.lower(text), first)


def corpus_dimensions() -> dict[str, Column]:
    """The dimensions of a table of documents with ``source``, ``lang`` and ``text``."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at about four bytes each; none for null."""
    return F.ceil(utf8_bytes(text) / BYTES_PER_TOKEN)


def rake(cells: DataFrame, dimensions: Sequence[str], flatten: float,
         targets: Mapping[str, Mapping[str, float]], tolerance: float = 0.005) -> DataFrame:
    """Add ``weight`` to cells with a ``tokens`` column so that every dimension's
    weighted tokens are in the proportions of its targets, within ``tolerance``.

    Targets that cannot all hold together are met as far as they go, and a
    warning gives the gap that remains."""
    for d in dimensions:
        total = F.sum("tokens").over(Window.partitionBy(d))
        if d in targets:
            shares = F.create_map(*[F.lit(x) for pair in targets[d].items() for x in pair])
            due = F.coalesce(F.try_element_at(shares, F.col(d).cast("string")), F.lit(0.0))
        else:
            due = F.pow(total.cast("double"), F.lit(flatten))
        cells = cells.withColumn(f"_due_{d}", due)
    cells = cells.withColumn("weight", F.lit(1.0))

    def held(d: str) -> Column:
        return F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(d))

    before = math.inf
    while True:
        for _ in range(SWEEPS_PER_ROUND):
            for d in dimensions:
                cells = cells.withColumn("weight", F.coalesce(
                    F.try_divide(F.col("weight") * F.col(f"_due_{d}"), held(d)), F.lit(0.0)))
        cells = stage(cells, "raking")
        # The last dimension holds exactly; the ratios of the others must be alike.
        ratios = cells.select(*[F.try_divide(held(d), F.col(f"_due_{d}")).alias(d) for d in dimensions])
        spread = ratios.agg(*[F.try_divide(F.max(d), F.min(F.nullif(d, F.lit(0.0)))).alias(d) for d in dimensions],
                            *[F.max(F.col(d) == 0).alias(f"_none_{d}") for d in dimensions]).first()
        gap = max((spread[d] or 1.0) - 1 for d in dimensions)
        met = gap <= tolerance
        if met or abs(before - gap) <= STANDSTILL * gap:
            empty = [d for d in dimensions if spread[f"_none_{d}"]]
            if not met or empty:
                warnings.warn(f"targets cannot all hold together: ratios to them differ by up to {gap:.2%}"
                              + (f"; some values stay empty in {', '.join(empty)}" if empty else ""), stacklevel=2)
            break
        before = gap
    return cells.drop(*[f"_due_{d}" for d in dimensions])


def with_probability(cells: DataFrame, keep_share: float) -> DataFrame:
    """Turn weights into probabilities that keep ``keep_share`` of all tokens.

    A combination that is due more tokens than it has is kept whole. The
    common factor lies between the one that would do if none were kept whole
    and the one that keeps all of them whole; each pass over the combinations
    narrows this range to one of ``SCALES`` steps, however far weights differ.
    """
    weight, tokens = F.col("weight"), F.col("tokens")
    weighted = cells.where((weight > 0) & (tokens > 0))
    known = weighted.agg(F.min(weight).alias("least"), F.sum(weight * tokens).alias("due")).first()
    wanted = keep_share * (cells.agg(F.sum(tokens)).first()[0] or 0)
    if not known["due"] or not wanted:
        return cells.withColumn("probability", F.lit(0.0))
    low, high = math.log(wanted / known["due"]), -math.log(known["least"])
    while high - low > FACTOR_PRECISION:
        steps = [low + (high - low) * k / SCALES for k in range(SCALES + 1)]
        kept = weighted.agg(*[F.sum(F.least(F.lit(1.0), F.exp(F.log(weight) + x)) * tokens)
                              for x in steps[1:-1]]).first()
        enough = next((k for k, x in enumerate(kept, 1) if x >= wanted), SCALES)
        low, high = steps[enough - 1], steps[enough]
    # Rounding must not take a sliver from a combination that is kept whole.
    share = F.exp(F.log(weight) + high + FACTOR_PRECISION)
    return cells.withColumn("probability", F.when(weight > 0, F.least(F.lit(1.0), share)).otherwise(0.0))


def mix(docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column, key: str = "doc_id",
        flatten: float = 0.7, keep_share: float = 0.7,
        targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0, out: str = "mix") -> DataFrame:
    """The sampled documents, with the column ``out``: their dimensions, tokens and probability.

    ``dimensions`` maps names to columns, and ``targets`` some of those names
    to the share of each value; values without a share are left out.
    """
    names = list(dimensions)
    described = docs.select(F.struct(*docs.columns).alias("document"), F.col(key).alias("key"), F.struct(
        *[F.coalesce(c.cast("string"), F.lit("")).alias(d) for d, c in dimensions.items()],
        tokens.cast("bigint").alias("tokens")).alias("mix"))
    cells = stage(described.groupBy(*[F.col(f"mix.{d}").alias(d) for d in names])
                  .agg(F.sum("mix.tokens").alias("tokens")), "mixture")
    weights = with_probability(rake(cells, names, flatten, targets or {}), keep_share)
    weights = weights.select(F.struct(*names).alias("cell"), "probability")
    kept = (described.withColumn("cell", F.struct(*[F.col(f"mix.{d}").alias(d) for d in names])).join(weights, "cell")
            .where(unit_interval(seed, F.col("key")) < F.col("probability")))
    return kept.select(*[F.col("document")[c].alias(c) for c in docs.columns if c != out],
                       F.col("mix").withField("probability", F.col("probability")).alias(out))
