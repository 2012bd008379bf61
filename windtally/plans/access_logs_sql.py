"""Expected-result SQL (DuckDB dialect) for the access-log queries.

These statements restate, in plain SQL over the landed tables, what the Spark
jobs in :mod:`windtally.plans.access_logs` compute. Tests run them in DuckDB
and compare rows. They cover the default path ``/analysis/path`` and
parameter ``id``. DuckDB's URL decoder rejects invalid UTF-8, which it
reports as null; the Spark jobs decode such bytes to replacement characters.
Neither form equals the watched path or an integer key, so hits, counts and
rejects agree, while decoded text itself is not compared here.
"""

from __future__ import annotations

# Distinct batches unnested to logs with decoded path, parameters, key and
# reject reason: the common prefix of the statements below.
ANNOTATED_LOGS = r"""
WITH batches AS (
  SELECT DISTINCT ON (shard_id, cursor) shard_id, cursor, source_ts_ms, groups
  FROM {source}
),
with_min AS (
  SELECT *,
    list_min(list_transform(groups, lambda g:
      CASE WHEN regexp_full_match(g.logs[1].contents['request_time'], '[+-]?[0-9]+')
           THEN TRY_CAST(g.logs[1].contents['request_time'] AS BIGINT) END)) * 1000
      AS batch_min_ms
  FROM batches
),
grp AS (
  SELECT shard_id, cursor, source_ts_ms, batch_min_ms, CAST(gi - 1 AS INTEGER) AS group_idx,
         groups[gi] AS g
  FROM (SELECT *, generate_subscripts(groups, 1) AS gi FROM with_min)
),
lg AS (
  SELECT shard_id, cursor, source_ts_ms, batch_min_ms, group_idx,
         g.topic AS topic, g.source AS source, CAST(li - 1 AS INTEGER) AS log_idx,
         g.logs[li] AS l
  FROM (SELECT *, generate_subscripts(g.logs, 1) AS li FROM grp)
),
logs AS (
  SELECT shard_id, cursor, source_ts_ms, batch_min_ms, group_idx, log_idx, topic, source,
         l.time AS log_time,
         l.contents['request_time'] AS request_time,
         l.contents['uri'] AS uri,
         l.contents['request_id'] AS request_id,
         l.contents['status'] AS status,
         l.contents['remote_addr'] AS remote_addr,
         l.contents['body_bytes_sent'] AS body_bytes_sent,
         l.contents['http_user_agent'] AS http_user_agent
  FROM lg
),
dec AS (
  SELECT *,
    regexp_matches(regexp_extract(uri, '^[^#]*', 0),
                   '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') AS bad_escape,
    TRY(url_decode(regexp_extract(uri, '^[^?#]*', 0))) AS raw_decoded_path,
    list_transform(
      list_filter(string_split_regex(regexp_extract(uri, '^[^?#]*[?]([^#]*)', 1), '[&;]'),
                  lambda p: regexp_matches(p, '[^=]')),
      lambda p: {'name': TRY(url_decode(replace(regexp_extract(p, '^=*([^=]*)', 1), '+', ' '))),
            'value': TRY(url_decode(replace(regexp_extract(p, '(?s)^=*[^=]*=?(.*)', 1), '+', ' ')))})
      AS raw_params
  FROM logs
),
ann AS (
  SELECT *,
    CASE WHEN NOT bad_escape THEN raw_decoded_path END AS decoded_path,
    coalesce(NOT bad_escape AND lower(raw_decoded_path) = lower('{path}')
             AND len(list_filter(raw_params, lambda x: x.name = '{key}')) > 0, false) AS candidate,
    list_filter(raw_params, lambda x: x.name = '{key}')[1].value AS key_text,
    request_time IS NOT NULL AND NOT coalesce(
      regexp_full_match(request_time, '[+-]?[0-9]+')
      AND TRY_CAST(request_time AS BIGINT) IS NOT NULL, false) AS time_bad
  FROM dec
),
ann2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(key_text, '[+-]?[0-9]+') THEN TRY_CAST(key_text AS INTEGER) END
      AS key_value_raw
  FROM ann
),
annotated AS (
  SELECT *,
    CASE WHEN uri IS NULL THEN 'null_uri'
         WHEN bad_escape THEN 'bad_escape'
         WHEN candidate AND key_value_raw IS NULL THEN 'bad_key'
         WHEN time_bad AND (candidate OR log_idx = 0) THEN 'bad_time' END AS reject_reason
  FROM ann2
),
hits AS (
  SELECT shard_id, cursor, group_idx, log_idx, decoded_path AS path,
         key_value_raw AS key_value, request_ms, batch_min_ms, event_ms, source,
         http_user_agent, source_ts_ms,
         epoch_ms(event_ms - ((event_ms % {window_ms}) + {window_ms}) % {window_ms}) AS window_start,
         epoch_ms(event_ms - ((event_ms % {window_ms}) + {window_ms}) % {window_ms} + {window_ms})
           AS window_end
  FROM (
    SELECT *, CASE WHEN request_ms > 0 THEN request_ms ELSE source_ts_ms END AS event_ms
    FROM (SELECT *, CASE WHEN request_time IS NULL THEN 0
                         ELSE TRY_CAST(request_time AS BIGINT) * 1000 END AS request_ms
          FROM annotated WHERE candidate AND reject_reason IS NULL)
  )
)
"""


def annotated_logs(path: str = "/analysis/path", key: str = "id",
                   window_ms: int = 60000, source: str = "log_batches") -> str:
    """The shared prefix with its parameters filled in.

    ``source`` is the relation the batches are read from (a table name or a
    parenthesised subquery).
    """
    return (ANNOTATED_LOGS.replace("{path}", path).replace("{key}", key)
            .replace("{window_ms}", str(window_ms)).replace("{source}", source))


PREFIX = annotated_logs()

PATH_HITS = PREFIX + """
SELECT shard_id, cursor, group_idx, log_idx, path, key_value, request_ms, batch_min_ms,
  event_ms, window_start, window_end
FROM hits
"""

HIT_COUNTS_PER_MINUTE = PREFIX + """
SELECT window_start, window_end, path, key_value, count(*) AS hits
FROM hits GROUP BY ALL
"""

# Window counts with first-hit fields, search document and document id; the
# id hashes the JSON {"w":window start ms,"p":path,"k":key} (paths that match
# the watched path are plain ASCII, so no JSON escaping is needed).
DOCUMENTS = r"""
SELECT window_start, window_end, path, key_value, hits, first_request_ms, first_batch_min_ms,
  '{"path":"' || path || '","key":"' || key_value || '","count":"' || hits ||
  '","timestamp":"' || coalesce(first_batch_min_ms, 9223372036854775807) || '"}' AS document,
  sha256('{"w":' || epoch_ms(window_start) || ',"p":"' || path || '","k":' || key_value || '}')
    AS doc_id
FROM (
  SELECT window_start, window_end, path, key_value, count(*) AS hits,
    arg_min(request_ms, (cursor, shard_id, group_idx, log_idx)) AS first_request_ms,
    arg_min(batch_min_ms, (cursor, shard_id, group_idx, log_idx)) AS first_batch_min_ms
  FROM hits GROUP BY ALL
)
"""

ACCESS_LOG_HITS = PREFIX + DOCUMENTS

MALFORMED_LOGS = PREFIX + """
SELECT shard_id, cursor, group_idx, log_idx, uri, request_time, reject_reason
FROM annotated WHERE reject_reason IS NOT NULL
"""

BATCH_LOG_STATS = PREFIX + """
SELECT shard_id, cursor, source_ts_ms, CAST(len(groups) AS INTEGER) AS group_count,
  CAST(coalesce(list_sum(list_transform(groups, lambda g: len(g.logs))), 0) AS BIGINT) AS log_count,
  batch_min_ms
FROM with_min
"""

FLATTEN_LOGS = PREFIX + """
SELECT shard_id, cursor, source_ts_ms, group_idx, log_idx, topic, source, log_time,
  request_time, uri, request_id
FROM logs
"""

KEY_ACTIVITY_SUMMARY = PREFIX + """
SELECT key_value, count(*) AS hits, min(window_start) AS first_window,
  max(window_start) AS last_window, count(DISTINCT window_start) AS active_minutes,
  count(DISTINCT path) AS spellings
FROM hits GROUP BY key_value
"""

HITS_HOURLY_ROLLUP = PREFIX + """
SELECT date_trunc('hour', window_start) AS hour_start, path, key_value, count(*) AS hits
FROM hits GROUP BY ALL
"""

HITS_AGAINST_LAST_HOUR = PREFIX + """,
m AS (SELECT window_start, key_value, count(*) AS hits FROM hits GROUP BY ALL),
p AS (
  SELECT *, CAST(coalesce((SELECT sum(o.hits) FROM m o
    WHERE o.key_value = m.key_value AND o.window_start < m.window_start
      AND o.window_start >= m.window_start - INTERVAL 60 MINUTE), 0) AS BIGINT) AS prior_hour_hits
  FROM m
)
SELECT *, CASE WHEN prior_hour_hits > 0 THEN hits * 60 / prior_hour_hits END AS ratio FROM p
"""

LOG_FIELD_CATALOG = PREFIX + r""",
entries AS (SELECT unnest(map_entries(l.contents)) AS e FROM lg),
kinds AS (
  SELECT e.key AS field, e.value AS value,
    CASE WHEN e.value IS NULL THEN 'null' WHEN e.value = '' THEN 'empty'
         WHEN regexp_full_match(e.value, '[+-]?[0-9]+') THEN 'integer'
         WHEN regexp_full_match(e.value, '[+-]?[0-9]+[.][0-9]+') THEN 'decimal' ELSE 'text' END AS kind
  FROM entries
)
SELECT field, kind, count(*) AS logs, count(*) / (SELECT count(*) FROM lg) AS share,
  count(DISTINCT value) AS distinct_values
FROM kinds GROUP BY field, kind
"""

# Rejects that pass once spaces around the key's value and the request time are ignored.
QUARANTINE_RELEASE = PREFIX + r""",
trimmed AS (
  SELECT *, trim(key_text, ' ') AS k, trim(request_time, ' ') AS rt
  FROM annotated WHERE reject_reason IN ('bad_key', 'bad_time') AND candidate
),
released AS (
  SELECT decoded_path AS path, CAST(k AS INTEGER) AS key_value,
    CASE WHEN coalesce(CAST(rt AS BIGINT), 0) > 0 THEN CAST(rt AS BIGINT) * 1000 ELSE source_ts_ms END AS ms
  FROM trimmed
  WHERE regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL
    AND (rt IS NULL OR regexp_full_match(rt, '[+-]?[0-9]+')
         AND TRY_CAST(rt AS BIGINT) BETWEEN -62135596800 AND 253402300799)
),
parts AS (
  SELECT window_start, path, key_value, 0 AS released FROM hits
  UNION ALL SELECT epoch_ms(ms - ((ms % 60000) + 60000) % 60000), path, key_value, 1 FROM released
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, path, key_value, count(*) AS hits,
  CAST(sum(released) AS BIGINT) AS released_hits
FROM parts GROUP BY ALL
"""

CLIENT_ERASURE = PREFIX + r""",
client AS (
  SELECT remote_addr FROM logs WHERE remote_addr IS NOT NULL
  GROUP BY remote_addr ORDER BY count(*) DESC, remote_addr LIMIT 1
),
counted AS (
  SELECT h.window_start, h.path, h.key_value, count(*) AS hits_before,
    count(*) FILTER (l.remote_addr IS NULL OR l.remote_addr NOT IN (SELECT remote_addr FROM client)) AS hits_after
  FROM hits h JOIN logs l USING (shard_id, cursor, group_idx, log_idx) GROUP BY ALL
)
SELECT window_start, path, key_value,
  sha256('{"w":' || epoch_ms(window_start) || ',"p":"' || path || '","k":' || key_value || '}') AS doc_id,
  hits_before, hits_after
FROM counted WHERE hits_after < hits_before
"""
