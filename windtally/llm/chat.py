"""Chat formatting: from differently laid out records to one training text.

Records of several sources keep prompts, instructions or message lists under
different names. The paths of the nested fields that a row fills are hashed to
a fingerprint of its layout, and the fingerprint selects a declarative mapping
that turns the row into canonical turns of a role and a text. Rows of many
layouts can stand in one table.

The template puts each turn between marks::

    <|role:user|>
    text
    <|end|>

A backslash keeps marks that occur in the texts apart from real ones, and
:func:`parse` undoes it, so formatting loses nothing. The result is a list of
segments; those under the loss mask are the assistant's texts, which a trainer
learns to produce.

A null text or role is empty. A record without turns gives no segments. A row
whose layout is unknown gets a null layout and null turns; it is not dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINED_ROLE = "assistant"
OPEN, CLOSE, END = "<|role:", "|>\n", "\n<|end|>\n"


@dataclass(frozen=True)
class Layout:
    """How rows that fill ``fields`` (and perhaps ``optional``) become turns.

    Fields are paths such as ``messages[].role``. ``turns`` builds an array of
    (role, text) from the row's columns.
    """

    name: str
    fields: tuple[str, ...]
    turns: Callable[[], Column]
    optional: tuple[str, ...] = ()


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _messages(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Callable[[], Column]:
    def build() -> Column:
        def one(m: Column) -> Column:
            known = m[role]
            for old, new in (names or {}).items():
                known = F.when(m[role] == old, F.lit(new)).otherwise(known)
            return _turn(known, m[text])
        return F.transform(column, one)
    return build


LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout("turns", ("turns[].role", "turns[].text"), _messages("turns", "role", "text")),
    Layout("exchange", ("conversations[].from", "conversations[].value"), _messages(
        "conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout("completion", ("prompt", "completion"), lambda: F.array(
        _turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
    Layout("instruction", ("instruction", "output"), lambda: F.array(
        _turn("user", F.concat_ws("\n\n", "instruction", "input")),
        _turn("assistant", F.col("output"))), ("input",)),
)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all leaf fields of a nested type; ``[]`` stands for array elements."""
    if isinstance(kind, T.StructType):
        dot = f"{path}." if path else ""
        return [p for f in kind.fields for p in field_paths(f.dataType, dot + f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def _fingerprint(paths: Sequence[str] | Column) -> Column:
    names = paths if isinstance(paths, Column) else F.array(*[F.lit(p) for p in sorted(paths)])
    return F.xxhash64(names)


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of (role, text), to every record.

    A column counts as filled if it is not null; fields inside it always count.
    """
    known = {p for layout in layouts for p in layout.fields + layout.optional}
    present = sorted(known & set(field_paths(records.schema)))
    filled = F.array_compact(F.array(*[
        F.when(F.col(p.split("[")[0].split(".")[0]).isNotNull(), F.lit(p)) for p in present]))
    complete = records.withColumn("_print", _fingerprint(filled.cast("array<string>"))).withColumns(
        {p: F.lit(None).cast("string") for layout in layouts for p in layout.optional if p not in present})
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if set(layout.fields) <= set(present):
            forms = [_fingerprint(layout.fields + more) for n in range(len(layout.optional) + 1)
                     for more in combinations(layout.optional, n)]
            name = F.when(F.col("_print").isin(*forms), F.lit(layout.name)).otherwise(name)
            turns = F.when(F.col("_print").isin(*forms), layout.turns()).otherwise(turns)
    return complete.select(*[c for c in records.columns if c not in ("layout", "turns")],
                           name.alias("layout"), turns.alias("turns"))


def from_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Records of the ``turns`` layout from a table with one row per turn."""
    turns = F.sort_array(F.collect_list(F.struct(order, "role", "text")))
    return rows.groupBy(key).agg(F.transform(turns, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """``text`` with a backslash before backslashes and bars, so that it holds no mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def segments(turns: Column) -> Column:
    """The formatted conversation as an array of (text, loss), in order."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))


def formatted(parts: Column) -> Column:
    """The training text that segments make up."""
    return F.array_join(F.transform(parts, lambda s: s["text"]), "")


def trained_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(parts, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation: the inverse of the template."""
    pieces = F.filter(F.split(text, r"\n<\|end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|role:((?:[^|\\]|\\.)*+)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|role:(?:[^|\\]|\\.)*+\|>\n", "")).alias("text")))


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout``, ``turns`` and ``segments`` to records of any known layout."""
    return canonical_turns(records, layouts).withColumn("segments", segments(F.col("turns")))
