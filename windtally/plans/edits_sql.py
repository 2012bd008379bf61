"""Expected-result SQL (DuckDB dialect) for the edit-feed queries in :mod:`windtally.plans.edits`."""

from __future__ import annotations

# Each edit once (copies are identical rows), with its timestamps as plain
# UTC timestamps.
DISTINCT_EDITS = """
WITH e AS (
  SELECT edit_id, make_timestamp(epoch_us(arrival_time)) AS arrival_time,
         make_timestamp(epoch_us(event_time)) AS event_time, channel, title, "user",
         byte_diff, summary, diff_url, is_minor, is_new, is_unpatrolled, is_bot, is_talk
  FROM (SELECT DISTINCT ON (edit_id) * FROM edit_events)
)
"""


def _floor(col: str, width_ms: int) -> str:
    ms = f"epoch_ms({col})"  # works for plain and zone-aware timestamps
    return f"epoch_ms({ms} - ((({ms}) % {width_ms}) + {width_ms}) % {width_ms})"


def _byte_totals(col: str) -> str:
    return DISTINCT_EDITS + f"""
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, "user", byte_total,
  '(' || coalesce("user", 'null') || ',' || byte_total || ')' AS value
FROM (SELECT {_floor(col, 5000)} AS window_start, "user",
             CAST(sum(byte_diff) AS BIGINT) AS byte_total
      FROM e GROUP BY ALL)
"""


EDIT_VOLUME = _byte_totals("arrival_time")

EDIT_VOLUME_EVENT_TIME = _byte_totals("event_time")

EDIT_DEDUP = DISTINCT_EDITS + "SELECT * FROM e"

EDIT_ACTIVITY_PER_CHANNEL_MINUTE = DISTINCT_EDITS + f"""
SELECT {_floor("event_time", 60000)} AS window_start, channel, count(*) AS edits,
  CAST(sum(CASE WHEN byte_diff > 0 THEN byte_diff ELSE 0 END) AS BIGINT) AS bytes_added,
  CAST(sum(CASE WHEN byte_diff < 0 THEN -CAST(byte_diff AS BIGINT) ELSE 0 END) AS BIGINT)
    AS bytes_removed,
  CAST(sum(byte_diff) AS BIGINT) AS net_bytes
FROM e GROUP BY ALL
"""

USER_BYTE_TOTALS = DISTINCT_EDITS + """
SELECT "user", count(*) AS edits,
  CAST(sum(CASE WHEN byte_diff > 0 THEN byte_diff ELSE 0 END) AS BIGINT) AS bytes_added,
  CAST(sum(CASE WHEN byte_diff < 0 THEN -CAST(byte_diff AS BIGINT) ELSE 0 END) AS BIGINT)
    AS bytes_removed,
  CAST(sum(byte_diff) AS BIGINT) AS net_bytes,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM e GROUP BY "user"
"""

TOP_EDITORS_PER_HOUR = DISTINCT_EDITS + f"""
SELECT hour_start, CAST(rank AS INTEGER) AS rank, "user", edits, net_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start
                               ORDER BY edits DESC, "user" ASC) AS rank
  FROM (SELECT {_floor("event_time", 3600000)} AS hour_start, "user", count(*) AS edits,
               CAST(sum(byte_diff) AS BIGINT) AS net_bytes
        FROM e WHERE "user" IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

MOST_EDITED_TITLES_PER_HOUR = DISTINCT_EDITS + f"""
SELECT hour_start, channel, CAST(rank AS INTEGER) AS rank, title, edits, distinct_users FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start, channel
                               ORDER BY edits DESC, title ASC) AS rank
  FROM (SELECT {_floor("event_time", 3600000)} AS hour_start, channel, title,
               count(*) AS edits, count(DISTINCT "user") AS distinct_users
        FROM e GROUP BY ALL))
WHERE rank <= 5
"""

BOT_SHARE_PER_CHANNEL_HOUR = DISTINCT_EDITS + f"""
SELECT *, bot_edits / edits AS bot_share FROM (
  SELECT {_floor("event_time", 3600000)} AS hour_start, channel, count(*) AS edits,
         count(*) FILTER (WHERE is_bot) AS bot_edits
  FROM e GROUP BY ALL)
"""

LATE_EDIT_ARRIVALS = DISTINCT_EDITS + """
SELECT edit_id, channel, "user", event_time, arrival_time,
  epoch_ms(arrival_time) - epoch_ms(event_time) AS delay_ms
FROM e WHERE epoch_ms(arrival_time) - epoch_ms(event_time) > 30000
"""

NEW_PAGES_PER_CHANNEL_HOUR = DISTINCT_EDITS + f"""
SELECT {_floor("event_time", 3600000)} AS hour_start, channel,
  count(*) FILTER (WHERE is_new) AS new_pages,
  CAST(coalesce(sum(byte_diff) FILTER (WHERE is_new), 0) AS BIGINT) AS new_page_bytes
FROM e GROUP BY ALL
"""

EDIT_USER_CASE_COLLISIONS = DISTINCT_EDITS + """
SELECT user_lower, "user", edits FROM (
  SELECT *, count(*) OVER (PARTITION BY user_lower) AS spellings FROM (
    SELECT lower("user") AS user_lower, "user", count(*) AS edits
    FROM e WHERE "user" IS NOT NULL GROUP BY ALL))
WHERE spellings >= 2
"""

REDELIVERED_EDITS_PER_CHANNEL_HOUR = f"""
SELECT {_floor("event_time", 3600000)} AS hour_start, channel, count(*) AS edits,
  CAST(sum(copies) AS BIGINT) AS deliveries, count(*) FILTER (WHERE copies > 1) AS redelivered
FROM (SELECT edit_id, count(*) AS copies, min(channel) AS channel, min(event_time) AS event_time
      FROM edit_events GROUP BY edit_id)
GROUP BY ALL
"""

PAGE_REVERTS = DISTINCT_EDITS + """,
o AS (
  SELECT *, lag(edit_id) OVER page AS reverted_edit_id, lag("user") OVER page AS reverted_user,
    lag(byte_diff) OVER page AS reverted_diff
  FROM e WINDOW page AS (PARTITION BY channel, title ORDER BY event_time, edit_id)
)
SELECT edit_id, reverted_edit_id, channel, title, "user", reverted_user, event_time, byte_diff
FROM o WHERE byte_diff <> 0 AND CAST(byte_diff AS BIGINT) + reverted_diff = 0
  AND "user" IS DISTINCT FROM reverted_user
"""
