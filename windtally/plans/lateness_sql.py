"""Expected-result SQL (DuckDB dialect) for :mod:`windtally.plans.lateness`.

Unlike the Spark jobs, these statements compute each hit's watermark with
one plain window per shard over all hits, which is simple and exact on a
single machine.
"""

from __future__ import annotations

from windtally.plans.access_logs_sql import PREFIX

WATERMARKED = PREFIX + """,
hitsx AS (
  SELECT *, CASE WHEN batch_min_ms IS NOT NULL AND batch_min_ms <= event_ms
                 THEN batch_min_ms END AS prop
  FROM hits
),
wm_hits AS (
  SELECT *, max(prop) OVER (PARTITION BY shard_id ORDER BY cursor, group_idx, log_idx
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM hitsx
),
marked AS (
  SELECT *, coalesce(watermark_ms >= epoch_ms(window_end) - 1, false) AS is_late FROM wm_hits
),
kept_counts AS (
  SELECT window_start, window_end, path, key_value, count(*) AS hits,
    arg_min(request_ms, (cursor, shard_id, group_idx, log_idx)) AS first_request_ms,
    arg_min(batch_min_ms, (cursor, shard_id, group_idx, log_idx)) AS first_batch_min_ms
  FROM marked WHERE NOT is_late GROUP BY ALL
)
"""

SHARD_WATERMARKS = WATERMARKED + """
SELECT shard_id, cursor,
  max(p) OVER (PARTITION BY shard_id ORDER BY cursor ROWS UNBOUNDED PRECEDING) AS watermark_ms
FROM (SELECT b.shard_id, b.cursor, max(h.prop) AS p
      FROM batches b LEFT JOIN hitsx h ON b.shard_id = h.shard_id AND b.cursor = h.cursor
      GROUP BY ALL)
"""

LATE_HITS = WATERMARKED + """
SELECT shard_id, cursor, group_idx, log_idx, path, key_value, event_ms, window_start, watermark_ms
FROM marked WHERE is_late
"""

ACCESS_LOG_HITS_DROP_LATE = WATERMARKED + r"""
SELECT *,
  '{"path":"' || path || '","key":"' || key_value || '","count":"' || hits ||
  '","timestamp":"' || coalesce(first_batch_min_ms, 9223372036854775807) || '"}' AS document,
  sha256('{"w":' || epoch_ms(window_start) || ',"p":"' || path || '","k":' || key_value || '}')
    AS doc_id
FROM kept_counts
"""

OPEN_HIT_WINDOWS = WATERMARKED + """
SELECT window_start, window_end, path, key_value, hits FROM kept_counts
WHERE (SELECT max(prop) FROM hitsx) IS NULL
   OR epoch_ms(window_end) - 1 > (SELECT max(prop) FROM hitsx)
"""

HIT_WINDOW_AUDIT = WATERMARKED + """
SELECT window_start, path, key_value, hits, first_request_ms,
  epoch_ms(window_end) - 1 AS record_ts_ms,
  'path:' || path || ' count:' || hits || ' timestamp' || first_request_ms ||
  ' ctx.timestamp:' || (epoch_ms(window_end) - 1) AS line
FROM kept_counts
"""

LATE_LOSS_PER_HOUR = WATERMARKED + """
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS hits,
  count(*) FILTER (WHERE is_late) AS late,
  count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM marked GROUP BY ALL
"""

WATERMARK_LAG_PER_SHARD = WATERMARKED + """
SELECT shard_id, max(prop) AS final_watermark_ms, max(event_ms) AS max_event_ms,
  max(event_ms) - max(prop) AS lag_ms
FROM hitsx GROUP BY shard_id
"""
