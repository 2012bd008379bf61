"""Document quality rules: text statistics and a learned decision list.

Statistics come from built-in column functions over the whole text. The
decision list is learned by sequential covering: one rule at a time, each a
conjunction of thresholds that describes low-quality documents. A rule is
grown on one part of the labelled examples, pruned on the other, and kept
only if it is precise there; the examples it covers are then set aside. The
result is an ordered ``CASE WHEN`` expression that Spark evaluates with the
statistics, so applying it needs no Python on the executors.

A null, empty or blank text has no words and fails the base rules. Without
labels (or with one class only) no rule is learned and only the base rules
apply. Repeated labels count as repeated examples.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.text import bind, in_share, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratios the decision list may put thresholds on.
FEATURES = {
    "mean_word_chars": lambda s: s["word_chars"] / s["n_words"],
    "symbol_share": lambda s: s["n_symbols"] / s["word_chars"],
    "upper_share": lambda s: s["n_upper"] / s["word_chars"],
    "mark_share": lambda s: s["n_marks"] / s["n_words"],
    "dup_line_share": lambda s: s["n_dup_lines"] / s["n_lines"],
    "repeat_share": lambda s: s["n_repeat_words"] / s["n_words"],
    "distinct_share": lambda s: s["n_distinct_words"] / s["n_words"],
    "words_per_line": lambda s: s["n_words"] / s["n_lines"],
}


def _repeat_words(tokens: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text."""
    n = F.size(tokens)
    window_keys = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)])))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda s: F.filter(s, lambda x, j: (
            x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"]))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda a, j: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - a, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    return bind(window_keys, lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(F.lit(0)))


def _count(text: Column, but: str) -> Column:
    """Characters left after removing everything that matches ``but``."""
    return F.length(F.regexp_replace(text, but, ""))


def statistics(text: Column) -> Column:
    """All statistics of one text as a struct of integers."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(w: Column, x: Column) -> Column:
        counts = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_distinct_words": F.size(F.array_distinct(w)),
            "n_repeat_words": _repeat_words(w),
            "n_lines": F.size(x),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_symbols": _count(text, r"[^#*$%&|<>]+"),
            "n_upper": _count(text, r"[^\p{Lu}]+"),
            "n_marks": _count(text, r"[^!?]+"),
        }
        return F.struct(*[v.cast("bigint").alias(k) for k, v in counts.items()])

    return bind(words(text), lambda w: bind(lines, lambda x: measured(w, x)))


def base_failed(s: Column) -> Column:
    """Too short to judge, or made up largely of repeated passages."""
    return (s["n_words"] < MIN_WORDS) | (
        100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, with ``below``, ``feature < threshold``."""

    feature: str
    below: bool
    threshold: float

    def column(self, s: Column) -> Column:
        value = FEATURES[self.feature](s)
        return value < self.threshold if self.below else value >= self.threshold

    def holds(self, value: float | None) -> bool:
        return value is not None and (value < self.threshold) == self.below


Rule = tuple[Condition, ...]


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int,
                      key: str = "doc_id", text: str = "text") -> list[tuple[dict, bool]]:
    """Features and label of at most ``max_examples`` labelled documents.

    The sample is drawn by a hash of the key, so a rerun learns the same
    rules. Its bound also bounds the broadcast and what reaches the driver.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull())
    sample = (usable.where(in_share(F.xxhash64(key), max_examples, usable.count()))
              .select(F.col(key).alias("_key"), (F.col("quality") == 0).alias("_low"))
              .orderBy(F.xxhash64("_key"), "_low").limit(max_examples))
    measured = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
                .join(F.broadcast(sample), "_key")
                .select("_low", bind(statistics(F.col("_text")), lambda s: F.when(
                    ~base_failed(s), F.struct(*[f(s).alias(k) for k, f in FEATURES.items()])
                )).alias("_f"), F.xxhash64("_key").alias("_order")))
    # Filtered here: a filter on the statistics would move below the join.
    rows = [r for r in measured.collect() if r["_f"]]
    rows.sort(key=lambda r: (r["_order"], r["_low"]))
    return [(r["_f"].asDict(), r["_low"]) for r in rows]


def learn_rules(examples: list[tuple[dict, bool]], min_precision: float = 0.95,
                min_covered: int = 5, max_rules: int = 12, cuts: int = 48) -> list[Rule]:
    """Sequential covering over labelled examples; row sets are integer bit masks.

    Two thirds of the examples grow rules, the rest prune and judge them. A
    rule must cover ``min_covered`` low-quality examples in both parts together and be
    right for at least ``min_precision`` of what it covers in each.
    """
    n = len(examples)
    low = sum(1 << i for i, (_, is_low) in enumerate(examples) if is_low)
    high = ((1 << n) - 1) & ~low
    judge = sum(1 << i for i in range(2, n, 3))
    grow = ((1 << n) - 1) & ~judge
    if not low or not high:
        return []

    masks: dict[Condition, int] = {}
    for feature in FEATURES:
        values = sorted({f[feature] for f, _ in examples if f[feature] is not None})
        for k in range(1, cuts):
            at = k * (len(values) - 1) / cuts
            if values and (cut := (values[int(at)] + values[int(at + 0.999999)]) / 2) > values[0]:
                for below in (False, True):
                    c = Condition(feature, below, cut)
                    if c not in masks:
                        masks[c] = sum(1 << i for i, (f, _) in enumerate(examples)
                                       if c.holds(f[feature]))

    def precision(rows: int) -> float:
        return (rows & low).bit_count() / max(1, rows.bit_count())

    def gain(rows: int, narrowed: int) -> float:
        p = (narrowed & low).bit_count()
        return p * (log2(precision(narrowed)) - log2(precision(rows))) if p else 0.0

    rules: list[Rule] = []
    left = (1 << n) - 1
    while len(rules) < max_rules and (left & grow & low):
        rule, rows = [], left & grow
        while rows & high:
            best = max(masks, key=lambda c: gain(rows, rows & masks[c]))
            if gain(rows, rows & masks[best]) <= 0:
                break
            rule.append(best)
            rows &= masks[best]

        def cover(conditions: list[Condition]) -> int:
            rows = left
            for c in conditions:
                rows &= masks[c]
            return rows

        def worth(conditions: list[Condition]) -> float:
            rows = cover(conditions) & judge
            return ((rows & low).bit_count() - (rows & high).bit_count()) / max(1, rows.bit_count())

        kept = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        covered = cover(kept)
        if (not kept or (covered & low).bit_count() < min_covered
                or precision(covered & judge) < min_precision
                or precision(covered & grow) < min_precision):
            break
        rules.append(tuple(kept))
        left &= ~covered
    return rules


def accepts(rules: list[Rule], s: Column) -> Column:
    """The decision list as one ordered conditional expression over the statistics."""
    verdict = F.when(base_failed(s), F.lit(False))
    for rule in rules:
        condition = rule[0].column(s)
        for c in rule[1:]:
            condition = condition & c.column(s)
        verdict = verdict.when(condition, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    max_examples: int = 20_000) -> DataFrame:
    """Add ``quality``: the statistics of each text, ``base_failed`` and ``kept``."""
    rules = learn_rules(labelled_examples(docs, labels, max_examples, key, text))
    return docs.withColumn("quality", bind(statistics(F.col(text)), lambda s: F.struct(
        s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
        s["n_symbols"].alias("n_symbols"), s["n_dup_lines"].alias("n_dup_lines"),
        s["n_repeat_words"].alias("n_repeat_words"),
        base_failed(s).alias("base_failed"), accepts(rules, s).alias("kept"))))


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                        text: str = "text", max_examples: int = 20_000) -> DataFrame:
    """The documents that pass the base rules and the learned decision list."""
    rules = learn_rules(labelled_examples(docs, labels, max_examples, key, text))
    return docs.where(bind(statistics(F.col(text)), lambda s: accepts(rules, s)))
