"""Expected-result SQL (DuckDB dialect) for :mod:`windtally.plans.traffic`.

Only reports whose output does not contain decoded text are stated here:
DuckDB's URL decoder cannot turn invalid UTF-8 into replacement characters
as the Spark jobs do, so reports keyed by decoded paths are tested against a
Python brute force instead.
"""

from __future__ import annotations

from windtally.plans.access_logs_sql import PREFIX

# Event time of any log: request time when integer text and positive, else receipt.
LOG_EVENT = PREFIX + """,
ev AS (
  SELECT *, CASE WHEN regexp_full_match(request_time, '[+-]?[0-9]+')
                  AND TRY_CAST(request_time AS BIGINT) * 1000 > 0
                 THEN TRY_CAST(request_time AS BIGINT) * 1000 ELSE source_ts_ms END AS ev_ms
  FROM annotated
)
"""

STATUS_COUNTS_PER_HOUR = LOG_EVENT + """
SELECT epoch_ms(ev_ms - ((ev_ms % 3600000) + 3600000) % 3600000) AS hour_start, status,
  count(*) AS requests
FROM ev GROUP BY ALL
"""

INGEST_DELAY_PER_SHARD_HOUR = PREFIX + """
SELECT shard_id,
  epoch_ms(source_ts_ms - ((source_ts_ms % 3600000) + 3600000) % 3600000) AS hour_start,
  count(*) AS logs, max(delay_ms) AS max_delay_ms, avg(delay_ms) AS avg_delay_ms,
  count(*) FILTER (WHERE delay_ms > 60000) AS delayed_over_60s
FROM (SELECT *, source_ts_ms - TRY_CAST(request_time AS BIGINT) * 1000 AS delay_ms
      FROM logs
      WHERE regexp_full_match(request_time, '[+-]?[0-9]+')
        AND TRY_CAST(request_time AS BIGINT) IS NOT NULL)
GROUP BY ALL
"""

SHARD_THROUGHPUT_PER_MINUTE = PREFIX + """
SELECT shard_id,
  epoch_ms(source_ts_ms - ((source_ts_ms % 60000) + 60000) % 60000) AS window_start,
  count(*) AS batches, count(*) FILTER (WHERE log_count = 0) AS empty_batches,
  CAST(sum(len(groups)) AS BIGINT) AS groups, CAST(sum(log_count) AS BIGINT) AS logs
FROM (SELECT *, coalesce(list_sum(list_transform(groups, lambda g: len(g.logs))), 0) AS log_count
      FROM batches)
GROUP BY ALL
"""

MALFORMED_LOGS_PER_HOUR = PREFIX + """
SELECT * FROM (
  SELECT hour_start, shard_id, reject_reason, rejects,
    rejects / sum(rejects) OVER (PARTITION BY hour_start, shard_id) AS share
  FROM (SELECT epoch_ms(source_ts_ms - ((source_ts_ms % 3600000) + 3600000) % 3600000)
                 AS hour_start, shard_id, reject_reason, count(*) AS rejects
        FROM annotated GROUP BY ALL))
WHERE reject_reason IS NOT NULL
"""

USER_AGENT_COUNTS = PREFIX + """
SELECT http_user_agent AS user_agent, count(*) AS requests,
  count(*) FILTER (WHERE candidate AND reject_reason IS NULL) AS hits
FROM annotated GROUP BY ALL
"""

TOP_KEYS_PER_HOUR = PREFIX + """
SELECT hour_start, CAST(rank AS INTEGER) AS rank, key_value, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, key_value) AS rank
  FROM (SELECT date_trunc('hour', epoch_ms(event_ms)) AS hour_start, key_value,
               count(*) AS hits FROM hits GROUP BY ALL))
WHERE rank <= 10
"""

HOT_KEY_SHARE = PREFIX + """
SELECT key_value, hits, hits / (SELECT count(*) FROM hits) AS share
FROM (SELECT key_value, count(*) AS hits FROM hits GROUP BY ALL)
WHERE hits / (SELECT count(*) FROM hits) >= 0.01
"""

HITS_BY_SOURCE_HOST = PREFIX + """
SELECT date_trunc('hour', epoch_ms(event_ms)) AS hour_start, source, count(*) AS hits
FROM hits GROUP BY ALL
"""

HEAVY_HITTER_KEYS_APPROX = PREFIX + """
SELECT hour_start, key_value, hits_estimate FROM (
  SELECT *, sum(hits_estimate) OVER (PARTITION BY hour_start) AS n
  FROM (SELECT date_trunc('hour', epoch_ms(event_ms)) AS hour_start, key_value,
               count(*) AS hits_estimate FROM hits GROUP BY ALL))
WHERE hits_estimate >= n * 0.005
"""

REDELIVERED_BATCHES_PER_SHARD_HOUR = """
SELECT shard_id, epoch_ms(ts - ((ts % 3600000) + 3600000) % 3600000) AS hour_start,
  count(*) AS batches, CAST(sum(copies) AS BIGINT) AS deliveries,
  count(*) FILTER (WHERE copies > 1) AS redelivered,
  CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM (SELECT shard_id, cursor, count(*) AS copies, min(source_ts_ms) AS ts
      FROM log_batches GROUP BY shard_id, cursor)
GROUP BY ALL
"""

WINDOW_ARRIVAL_LAG = PREFIX + """
SELECT window_start, window_end, count(*) AS hits,
  max(source_ts_ms) - epoch_ms(window_end) AS last_receipt_after_end_ms,
  count(*) FILTER (WHERE source_ts_ms > epoch_ms(window_end)) AS hits_after_end
FROM hits GROUP BY window_start, window_end
"""
