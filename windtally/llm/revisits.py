"""Resolving "not modified" records of web archives (WARC).

A crawler that asks for a page it already has may get the status 304 and no
content; the archive then holds a revisit record with headers only. Such a
record is completed from the latest full response to the same canonical URL
that was captured before it, if their validators agree: the entity tags, else
the modification dates, else the payload digests. The result takes the
original's payload and headers, updated with those headers of the revisit that
a 304 may change.

The search is an as-of join over blocks of captures, so a URL with very many
captures is never in one task. Captures of the same instant do not count as
earlier. Among full responses of one instant the largest record id is taken.

Every revisit gives one row. Its ``outcome`` is ``resolved``, ``changed`` (the
validators differ), ``unverified`` (there is nothing to compare) or ``missing``
(no earlier full response, or no URL or time); only resolved ones have a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.operators.scans import running_max
from windtally.session import stage

# Header fields of a 304 that describe the connection or the missing content
# and so do not replace the stored ones.
NOT_UPDATED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port and fragment, its host in lower case."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"(?s)^[^:/]+://([^/?#]*)", 1)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_extract(url, r"(?s)^[^:/]+://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(F.startswith(rest, F.lit("/")), rest)
                                       .otherwise(F.concat(F.lit("/"), rest))))


def header_fields(block: Column) -> Column:
    """The (name, value) pairs of an HTTP header block, names in lower case."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("name"),
        F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))


def _field(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def _validator(fields: Column, digest: Column) -> Column:
    """Entity tag (compared weakly), modification date and payload digest."""
    return F.struct(F.regexp_replace(_field(fields, "etag"), "^W/", "").alias("tag"),
                    _field(fields, "last-modified").alias("date"), digest.alias("digest"))


def merged_fields(original: Column, revisit: Column) -> Column:
    """The original's header fields, updated with those a 304 may change."""
    updates = F.filter(revisit, lambda f: ~f["name"].isin(*NOT_UPDATED))
    names = F.transform(updates, lambda f: f["name"])
    return F.concat(F.filter(original, lambda f: ~F.array_contains(names, f["name"])), updates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``original_id``, ``headers`` and ``payload``.

    ``records`` has ``record_id`` (integer), ``url``, ``captured_at`` (timestamp),
    ``status``, ``headers`` (the HTTP header block), ``payload`` and
    ``payload_digest``. Repeated rows count once; other columns are ignored.
    """
    records = records.select(
        "record_id", "url", "captured_at", "status", "payload", "payload_digest",
        canonical_url(F.col("url")).alias("place"), F.unix_micros("captured_at").alias("at"),
        header_fields(F.col("headers")).alias("fields"))
    full = F.col("status") == 200
    narrow = records.where((full | (F.col("status") == 304)) & F.col("place").isNotNull() & F.col("at").isNotNull())
    narrow = narrow.select("place", "at", "record_id", F.when(full, F.struct("at", "record_id")).alias("held")).distinct()
    narrow = stage(narrow, "captures")
    latest = (running_max(narrow, ["place"], "at", "held", "earlier", "upto").where("held is null")
              .select("record_id", F.col("earlier.record_id").alias("original_id")).distinct())

    originals = records.where(full).select(
        F.col("record_id").alias("_key"), F.col("payload").alias("original_payload"),
        F.col("fields").alias("original_fields"), F.col("payload_digest").alias("original_digest"))
    originals = originals.dropDuplicates(["_key"])
    revisits = records.where(F.col("status") == 304).drop("payload").dropDuplicates(["record_id"])
    # Revisits without an original keep apart by their own id, or all would meet in one task.
    joined = (revisits.join(latest, "record_id", "left")
              .withColumn("_wanted", F.coalesce("original_id", "record_id")))
    # Joined on the key by which originals are already distinct, so payloads are shuffled once.
    joined = (joined.join(originals, (F.col("_wanted") == F.col("_key")) & F.col("original_id").isNotNull(), "left")
              .withColumn("now", _validator(F.col("fields"), F.col("payload_digest")))
              .withColumn("then", _validator(F.col("original_fields"), F.col("original_digest"))))
    agrees = F.coalesce(*[F.col(f"now.{v}") == F.col(f"then.{v}") for v in ("tag", "date", "digest")])
    outcome = (F.when(F.col("original_id").isNull(), "missing").when(agrees.isNull(), "unverified")
               .when(agrees, "resolved").otherwise("changed"))
    resolved = outcome == "resolved"
    return joined.select(
        "record_id", "url", "captured_at", outcome.alias("outcome"), "original_id",
        F.when(resolved, merged_fields(F.col("original_fields"), F.col("fields"))).alias("headers"),
        F.when(resolved, F.col("original_payload")).alias("payload"))
