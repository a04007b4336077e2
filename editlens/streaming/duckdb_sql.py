"""DuckDB reference SQL for tests: each stream's expected output after processing all input."""

from editlens.operators.duckdb_sql import DEDUP_LATEST, ROUTED
from editlens.reports.duckdb_sql import (
    ALL_EDITS,
    ARTICLE_PROFILES,
    CHURN,
    scored_deletions,
    count_if,
)

STREAM_ROUTE_MONITOR = f"""
SELECT window_start, {count_if("route = 'human'")} AS human_rows, {count_if("route = 'bot'")} AS bot_rows,
       count(error) AS dlq_rows, 100 * dlq_rows / count(*) AS dlq_pct,
       max(ingested_at) AS last_ingested
FROM {ROUTED} GROUP BY window_start
"""

STREAM_VANDALISM_ALERTS = f"""
SELECT DISTINCT event_id, title, "user", byte_delta, event_timestamp, risk_score, risk_level
FROM {scored_deletions(ROUTED)} WHERE route = 'human' AND risk_level <> 'LOW'
"""

STREAM_DEDUP_LATEST = DEDUP_LATEST

STREAM_HOURLY_VOLUME = f"""
SELECT editor_type, date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS edits_in_hour,
       {count_if("user_is_anon")} AS anon_edits, {count_if("is_minor")} AS minor_edits,
       {CHURN} AS total_bytes_changed
FROM {ALL_EDITS} WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_ROLLING_VOLUME = """
SELECT span_start, span_start + INTERVAL 6 HOUR AS span_end, count(*) AS rolling_6hr_total,
       count(*) / 6 AS rolling_6hr_avg
FROM (SELECT date_trunc('hour', event_timestamp) - to_hours(unnest(range(6))) AS span_start
      FROM wiki_edits WHERE event_timestamp IS NOT NULL)
GROUP BY span_start
"""

STREAM_EDIT_WAR_MONITOR = f"""
SELECT * EXCLUDE (reverts_approx, first_edit, last_edit) FROM ({ARTICLE_PROFILES})
WHERE article_status NOT IN ('Single Editor', 'Normal')
"""

STREAM_EDITOR_SESSIONS = """
WITH marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM wiki_edits WHERE "user" IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY "user" ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY event_timestamp) AS number
    FROM marked
)
SELECT "user", min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS total_edits, count(DISTINCT title) AS unique_pages,
       sum(byte_delta)::BIGINT AS net_bytes
FROM numbered GROUP BY "user", number
"""
