"""Expected-result SQL (DuckDB dialect) for :mod:`windtally.plans.consumers`.

Rewinds use the default instant: the middle of the batches' receipt times.
"""

from __future__ import annotations

from windtally.plans.access_logs_sql import DOCUMENTS, annotated_logs

# Per catalogued shard, the first cursor received at or after the midpoint.
REWIND = """
WITH t AS (SELECT (min(source_ts_ms) + max(source_ts_ms)) // 2 AS t FROM log_batches),
per AS (
  SELECT shard_id,
    min(cursor) FILTER (WHERE source_ts_ms >= (SELECT t FROM t)) AS first_after,
    max(cursor) AS last_cursor
  FROM log_batches GROUP BY shard_id
),
off AS (
  SELECT s.shard_id, coalesce(first_after, last_cursor + 1) AS start_cursor
  FROM shards s LEFT JOIN per ON s.shard_id = per.shard_id
)
"""

SHARD_REWIND_OFFSETS = REWIND + "SELECT shard_id, start_cursor FROM off"

# Latest commit per group and shard, ties to the larger commit id.
POSITIONS = """
WITH pos AS (
  SELECT consumer_group, shard_id, arg_max(cursor, (committed_at, commit_id)) AS cursor,
         make_timestamp(epoch_us(max(committed_at))) AS committed_at
  FROM checkpoint_commits GROUP BY ALL
)
"""

CONSUMER_START_POSITIONS = POSITIONS + "SELECT * FROM pos"

CHECKPOINT_REWINDS = """
SELECT commit_id, consumer_group, shard_id, cursor, previous_cursor,
  make_timestamp(epoch_us(committed_at)) AS committed_at FROM (
  SELECT *, lag(cursor) OVER (PARTITION BY consumer_group, shard_id
                              ORDER BY committed_at, commit_id) AS previous_cursor
  FROM (SELECT DISTINCT ON (commit_id) * FROM checkpoint_commits))
WHERE cursor < previous_cursor
"""

CONSUMER_LAG = POSITIONS + """,
b AS (
  SELECT DISTINCT ON (shard_id, cursor) shard_id, cursor, source_ts_ms,
    coalesce(list_sum(list_transform(groups, lambda g: len(g.logs))), 0) AS log_count
  FROM log_batches
)
SELECT p.consumer_group, p.shard_id,
  (SELECT count(*) FROM b WHERE b.shard_id = p.shard_id AND b.cursor >= p.cursor)
    AS batches_behind,
  (SELECT CAST(coalesce(sum(log_count), 0) AS BIGINT) FROM b
    WHERE b.shard_id = p.shard_id AND b.cursor >= p.cursor) AS logs_behind,
  (SELECT max(cursor) FROM b WHERE b.shard_id = p.shard_id) AS newest_cursor,
  (SELECT arg_max(source_ts_ms, cursor) FROM b WHERE b.shard_id = p.shard_id)
    - (SELECT source_ts_ms FROM b WHERE b.shard_id = p.shard_id AND b.cursor = p.cursor)
    AS lag_ms
FROM pos p
"""

SHARD_COVERAGE = """
WITH ids AS (
  SELECT shard_id FROM shards UNION SELECT shard_id FROM log_batches
  UNION SELECT shard_id FROM checkpoint_commits
)
SELECT i.shard_id, s.shard_id IS NOT NULL AS in_catalog, s.status,
  (SELECT count(DISTINCT cursor) FROM log_batches b WHERE b.shard_id = i.shard_id) AS batches,
  (SELECT min(source_ts_ms) FROM log_batches b WHERE b.shard_id = i.shard_id) AS first_ts_ms,
  (SELECT max(source_ts_ms) FROM log_batches b WHERE b.shard_id = i.shard_id) AS last_ts_ms,
  (SELECT count(DISTINCT commit_id) FROM checkpoint_commits c WHERE c.shard_id = i.shard_id)
    AS commits
FROM ids i LEFT JOIN shards s ON i.shard_id = s.shard_id
"""

START_POSITION_BATCHES = REWIND + """
SELECT DISTINCT b.shard_id, b.cursor, b.source_ts_ms
FROM log_batches b JOIN off o ON b.shard_id = o.shard_id AND b.cursor >= o.start_cursor
"""

# Batches kept after rewinding every catalogued shard to the midpoint.
REPLAYED = """(
  SELECT b.* FROM log_batches b JOIN (""" + SHARD_REWIND_OFFSETS + """) o
    ON b.shard_id = o.shard_id AND b.cursor >= o.start_cursor
)"""

LOG_REPLAY_FROM_TIME = annotated_logs(source=REPLAYED) + DOCUMENTS

TRACKED_PATH_HITS = annotated_logs() + r""",
rules AS (SELECT * FROM tracked_paths WHERE enabled),
paired AS (
  SELECT d.*, r.rule_id, r.param_name, CAST(r.window_seconds AS BIGINT) * 1000 AS wms,
    list_filter(d.raw_params, lambda x: x.name = r.param_name) AS kp
  FROM dec d JOIN rules r ON NOT d.bad_escape AND lower(d.raw_decoded_path) = lower(r.path)
),
checked AS (
  SELECT *, len(kp) > 0 AS cand,
    CASE WHEN regexp_full_match(kp[1].value, '[+-]?[0-9]+') THEN TRY_CAST(kp[1].value AS INTEGER)
    END AS kv,
    request_time IS NOT NULL AND NOT coalesce(
      regexp_full_match(request_time, '[+-]?[0-9]+')
      AND TRY_CAST(request_time AS BIGINT) IS NOT NULL, false) AS tbad
  FROM paired
),
rule_hits AS (
  SELECT rule_id, raw_decoded_path AS path, kv AS key_value, wms,
    CASE WHEN request_ms > 0 THEN request_ms ELSE source_ts_ms END AS event_ms
  FROM (SELECT *, CASE WHEN request_time IS NULL THEN 0
                       ELSE TRY_CAST(request_time AS BIGINT) * 1000 END AS request_ms
        FROM checked WHERE cand AND kv IS NOT NULL AND NOT tbad)
)
SELECT rule_id, epoch_ms(event_ms - ((event_ms % wms) + wms) % wms) AS window_start,
  epoch_ms(event_ms - ((event_ms % wms) + wms) % wms + wms) AS window_end,
  path, key_value, count(*) AS hits
FROM rule_hits GROUP BY ALL
"""

SEARCH_BULK_FILE = annotated_logs() + """
SELECT doc_id, '{"index":{"_index":"sls_analysis","_id":"' || doc_id || '"}}' AS action, document
FROM (""" + DOCUMENTS + ")"

CONSUMER_LAG_HISTORY = """
WITH b AS (
  SELECT DISTINCT ON (shard_id, cursor) shard_id, cursor, source_ts_ms,
    coalesce(list_sum(list_transform(groups, lambda g: len(g.logs))), 0) AS log_count
  FROM log_batches
),
c AS (
  SELECT DISTINCT ON (commit_id) commit_id, consumer_group, shard_id, cursor,
    make_timestamp(epoch_us(committed_at)) AS committed_at
  FROM checkpoint_commits
),
n AS (
  SELECT *, (SELECT max(b.cursor) FROM b WHERE b.shard_id = c.shard_id
               AND b.source_ts_ms * 1000 <= epoch_us(c.committed_at)) AS newest_cursor
  FROM c
)
SELECT commit_id, consumer_group, shard_id, cursor, committed_at, newest_cursor,
  (SELECT count(*) FROM b WHERE b.shard_id = n.shard_id
     AND b.cursor BETWEEN n.cursor AND n.newest_cursor) AS batches_behind,
  (SELECT CAST(coalesce(sum(log_count), 0) AS BIGINT) FROM b WHERE b.shard_id = n.shard_id
     AND b.cursor BETWEEN n.cursor AND n.newest_cursor) AS logs_behind,
  CASE WHEN newest_cursor >= cursor THEN
    (SELECT source_ts_ms FROM b WHERE b.shard_id = n.shard_id AND b.cursor = n.newest_cursor)
    - (SELECT source_ts_ms FROM b WHERE b.shard_id = n.shard_id AND b.cursor = n.cursor) END AS lag_ms
FROM n
"""

LOG_ARCHIVE_REPLAY = """
WITH b AS (SELECT DISTINCT shard_id, cursor, source_ts_ms FROM log_batches),
starts AS (SELECT shard_id, min(cursor) AS start_cursor FROM b WHERE source_ts_ms >= 1772422230000 GROUP BY 1)
SELECT shard_id,
       make_timestamp((source_ts_ms - source_ts_ms % 3600000) * 1000) AS hour_start,
       min(cursor) AS first_cursor, max(cursor) AS last_cursor,
       min(source_ts_ms) AS first_ts_ms, max(source_ts_ms) AS last_ts_ms,
       count(*) AS batches, count(*) FILTER (cursor >= start_cursor) AS replayed
FROM b LEFT JOIN starts USING (shard_id)
GROUP BY 1, 2
"""


# Rules that are switched off, counted over the batches before and after the handover time.
TRACKED_PATH_BACKFILL = (
    TRACKED_PATH_HITS.replace("WHERE enabled", "WHERE NOT enabled")
    .replace("SELECT rule_id, raw_decoded_path", "SELECT source_ts_ms < 1772422230000 AS past, rule_id, raw_decoded_path")
    .replace("count(*) AS hits", "count(*) AS hits, count(*) FILTER (past) AS backfilled_hits, "
             "count(*) FILTER (NOT past) AS live_hits"))
