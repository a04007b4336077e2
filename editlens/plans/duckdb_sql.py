"""DuckDB reference queries for the expected output of the batch jobs, used by the tests."""

from editlens import schemas
from editlens.operators import duckdb_sql as steps
from editlens.operators.duckdb_sql import EDIT_COLUMNS, latest, routed, with_doc
from editlens.reports import duckdb_sql as reports
from editlens.reports.duckdb_sql import count_if
from editlens.sources.duckdb_sql import FOLLOWED_CHANGES

_STORED = f"(SELECT table_name, {EDIT_COLUMNS} FROM {reports.ALL_EDITS})"


def _edit_records(changes: str) -> str:
    return f"""(
    SELECT if(route = 'bot', 'wiki_bot_edits', 'wiki_edits') AS table_name, {EDIT_COLUMNS}
    FROM {routed(changes)} WHERE route <> 'dlq')"""


def _deduplicated(*sources: str) -> str:
    union_sql = " UNION ALL ".join(f"SELECT * FROM {source}" for source in sources)
    return latest(f"({union_sql})", "table_name, event_id")


def stored_and_loaded(changes: str) -> str:
    """Return SQL for both edit tables after upserting ``changes`` into the existing rows."""
    return _deduplicated(_STORED, _edit_records(changes))


_INCOMING = _edit_records("raw_changes")
_BEFORE = _deduplicated(_STORED)
_AFTER = stored_and_loaded("raw_changes")

HOURLY_LOAD = f"SELECT * FROM {stored_and_loaded(FOLLOWED_CHANGES)}"

LOAD_WINDOW = f"SELECT * FROM {_deduplicated(_INCOMING)}"

REWRITE_DEDUPLICATED = f"SELECT * FROM {_BEFORE}"

DEAD_LETTER_CHANGES = steps.REJECTED_CHANGES

LOAD_RECOVERY = f"""
SELECT table_name AS output_name, ingested_at::DATE AS load_date, count(*) AS total_rows,
       sum(byte_delta)::BIGINT AS net_bytes
FROM (SELECT table_name, ingested_at, byte_delta FROM {_AFTER}
      UNION ALL SELECT 'archive', ingested_at, byte_delta FROM {_INCOMING}
      UNION ALL SELECT 'wiki_dlq', ingested_at, NULL FROM wiki_dlq
      UNION ALL SELECT 'wiki_dlq', ingested_at, NULL FROM ({DEAD_LETTER_CHANGES}))
GROUP BY ALL
"""

RECORD_LOAD_RUNS = f"""
WITH loaded AS (
    SELECT run_id, min(window_start) AS first_window, min(ingested_at) AS first_clock,
           count(DISTINCT ingested_at) AS clocks, {count_if("route = 'human'")} AS human_rows,
           {count_if("route = 'bot'")} AS bot_rows, {count_if("route = 'dlq'")} AS dlq_rows
    FROM {steps.ROUTED} GROUP BY run_id
)
SELECT run_id, coalesce(logged.execution_time, first_window) AS execution_time,
       if(logged.run_id IS NULL, first_clock, logged.started_at) AS started_at,
       if(logged.run_id IS NULL, clocks, logged.tries) AS tries,
       if(clocks IS NULL, logged.state, 'success') AS state, human_rows, bot_rows, dlq_rows
FROM load_runs AS logged FULL JOIN loaded USING (run_id)
"""

COMPACT_WAREHOUSE = f"""
SELECT table_name AS output_name, event_timestamp::DATE AS event_date, count(*) AS total_rows,
       count(DISTINCT event_id) AS unique_event_ids, sum(byte_delta)::BIGINT AS net_bytes,
       max(ingested_at) AS last_ingested
FROM (SELECT * FROM {_AFTER}
      UNION ALL BY NAME SELECT * REPLACE ('archive' AS table_name) FROM {_INCOMING}
      UNION ALL BY NAME SELECT 'wiki_dlq' AS table_name, ingested_at FROM wiki_dlq
      UNION ALL BY NAME SELECT 'wiki_dlq' AS table_name, ingested_at FROM ({DEAD_LETTER_CHANGES}))
GROUP BY ALL
"""

MIGRATE_EDIT_SCHEMA = f"""
WITH sources AS (
    SELECT if(route = 'bot', 'wiki_bot_edits', 'wiki_edits') AS table_name, event_id,
           {steps.integer("pageid")} AS page_id, {steps.integer("old_revid")} AS parent_revision_id,
           {steps.integer("userid")} AS user_id, {steps.integer("newlen")} AS page_size
    FROM {with_doc(steps.ROUTED)} WHERE route <> 'dlq' AND event_id NOT IN ('', 'None')
    QUALIFY row_number() OVER (
        PARTITION BY route, event_id ORDER BY ingested_at DESC, delivery_id DESC) = 1
)
SELECT * FROM {_AFTER} LEFT JOIN sources USING (table_name, event_id)
"""

APPEND_TABLES = f"""
SELECT table_name, ingested_at::DATE AS load_date, count(*) AS total_rows,
       {count_if("is_new")} AS appended_rows
FROM (SELECT table_name, ingested_at, false AS is_new FROM {_STORED}
      UNION ALL SELECT table_name, ingested_at, true FROM {_INCOMING}
      UNION ALL SELECT 'wiki_dlq', ingested_at, false FROM wiki_dlq
      UNION ALL SELECT 'wiki_dlq', ingested_at, true FROM ({DEAD_LETTER_CHANGES}))
GROUP BY ALL
"""

UPSERT_CHANGES = f"""
SELECT offer.table_name, offer.event_id,
       CASE WHEN was.table_name IS NULL THEN 'inserted'
            WHEN was IS NOT DISTINCT FROM now THEN 'unchanged' ELSE 'updated' END AS action,
       incoming_rows, was.ingested_at AS previous_ingested_at,
       now.ingested_at, now.title, now.comment
FROM (SELECT table_name, event_id, count(*) AS incoming_rows FROM {_INCOMING} GROUP BY ALL) AS offer
JOIN {_AFTER} AS now ON now.table_name = offer.table_name AND now.event_id = offer.event_id
LEFT JOIN {_BEFORE} AS was ON was.table_name = offer.table_name AND was.event_id = offer.event_id
"""

MERGE_BY_EVENT_DATE = f"""
WITH was AS MATERIALIZED {_BEFORE}, now AS MATERIALIZED {_AFTER}
SELECT table_name, event_timestamp::DATE AS event_date,
       {count_if("part = 'before'")} AS rows_before, {count_if("part = 'after'")} AS rows_after,
       {count_if("part = 'added'")} AS rows_added, {count_if("part = 'removed'")} AS rows_removed
FROM (SELECT 'before' AS part, * FROM was
      UNION ALL SELECT 'after', * FROM now
      UNION ALL SELECT 'added', * FROM (FROM now EXCEPT FROM was)
      UNION ALL SELECT 'removed', * FROM (FROM was EXCEPT FROM now))
GROUP BY ALL
"""

HOURLY_SUMMARY_REFRESH = f"""
SELECT if(table_name = 'wiki_edits', 'Human', 'Bot') AS editor_type,
       date_trunc('hour', event_timestamp) AS hour_bucket, {count_if("merged")} AS total_edits,
       {count_if("merged AND is_minor")} AS minor_edits,
       coalesce(sum(abs(byte_delta)) FILTER (merged), 0)::BIGINT AS total_churn,
       {count_if("NOT merged")} AS previous_edits
FROM (SELECT false AS merged, * FROM {_BEFORE} UNION ALL SELECT true, * FROM {_AFTER})
WHERE event_timestamp IS NOT NULL GROUP BY 1, 2 HAVING total_edits > 0
"""

RAW_TO_VANDALISM_REPORT = reports.top_risk_deletions(
    f"({LOAD_WINDOW} WHERE table_name = 'wiki_edits')", 50
)

BACKFILL_MISSED_HOURS = f"""
WITH loaded AS (
    SELECT date_trunc('hour', execution_time) AS hour FROM load_runs WHERE state = 'success'
), missed(hour) AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) FROM loaded
    EXCEPT FROM loaded
), landed AS (FROM raw_changes WHERE window_start IN (FROM missed)),
outcomes AS MATERIALIZED {routed("landed")},
filled AS MATERIALIZED {stored_and_loaded("landed")}
SELECT hour AS window_start,
       (SELECT count(*) FROM outcomes AS o WHERE o.window_start = hour) AS landed_rows,
       (SELECT count(error) FROM outcomes AS o WHERE o.window_start = hour) AS rejected_rows,
       (SELECT count(*) FROM filled AS f
        WHERE f.window_start = hour AND table_name = 'wiki_edits') AS human_rows,
       (SELECT count(*) FROM filled AS f
        WHERE f.window_start = hour AND table_name = 'wiki_bot_edits') AS bot_rows
FROM missed
"""


def _validated_lines_sql() -> str:
    extractors = {
        schemas.TEXT: steps.text,
        schemas.INTEGER: steps.integer,
        schemas.BOOLEAN: steps.flag,
        schemas.TIMESTAMP: steps.time,
    }
    error_exprs = ["if(doc IS NULL, 'not a JSON object', NULL)"]
    column_exprs = []
    for column in schemas.EDIT:
        name = column.name
        value = extractors[column.dataType](column.name)
        missing_error = (
            "NULL" if column.nullable else f"'missing required field: {name}'"
        )
        error_exprs.append(
            f"""CASE WHEN coalesce({steps.kind(name)}, 'NULL') = 'NULL' THEN {missing_error}
                     WHEN {value} IS NULL THEN 'invalid field type: {name}' END"""
        )
        column_exprs.append(f'if(error IS NULL, {value}, NULL) AS "{name}"')
    return f"""
    SELECT line_id, error, {", ".join(column_exprs)}
    FROM (SELECT *, coalesce({", ".join(error_exprs)}) AS error
          FROM {with_doc("archive_lines", "line")})"""


ENFORCE_SCHEMA = _validated_lines_sql()

ARCHIVE_RESTORE = f"""
SELECT DISTINCT ON (event_id)
       if(contains(lower("user"), 'bot'), 'wiki_bot_edits', 'wiki_edits') AS table_name,
       line_id, {EDIT_COLUMNS}
FROM ({ENFORCE_SCHEMA}) ANTI JOIN {_STORED} USING (event_id)
WHERE event_id NOT IN ('', 'None')
ORDER BY ingested_at DESC, line_id DESC
"""

ARCHIVE_RECONCILE = f"""
WITH archived AS MATERIALIZED (
    FROM (SELECT DISTINCT window_start, event_id, true AS in_archive FROM ({ENFORCE_SCHEMA}))
    WHERE COLUMNS(*) IS NOT NULL
), kept AS (
    FROM (SELECT DISTINCT window_start, event_id, true AS in_table FROM {_STORED})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT window_start, count(in_archive) AS archived_ids, count(in_table) AS stored_ids,
       count(*) - stored_ids AS only_archived, count(*) - archived_ids AS only_stored
FROM archived FULL JOIN kept USING (window_start, event_id)
WHERE window_start >= (SELECT min(window_start) FROM archived)
GROUP BY window_start
"""


def _size_patch(key: str) -> str:
    raw_value = steps.text(key)
    patch = f"json_object('{key}', try_cast({raw_value} AS BIGINT))"
    return f"if(regexp_full_match({raw_value}, '[0-9]{{1,9}}'), {patch}, '{{}}'::JSON)"


DLQ_REPLAY = f"""
WITH letters AS (
    SELECT raw_payload, count(*) AS copies, max(ingested_at) AS ingested_at
    FROM wiki_dlq GROUP BY raw_payload
), repaired AS (
    SELECT * EXCLUDE (doc), if(doc IS NULL, NULL,
           json_merge_patch(doc, {_size_patch("oldlen")}, {_size_patch("newlen")})) AS payload
    FROM {with_doc("letters", "raw_payload")}
)
SELECT raw_payload, copies, ingested_at, route, error,
       if(error IS NULL, event_id, NULL) AS event_id, if(error IS NULL, title, NULL) AS title,
       if(error IS NULL, "user", NULL) AS "user", if(error IS NULL, byte_delta, NULL) AS byte_delta,
       if(error IS NULL, event_timestamp, NULL) AS event_timestamp
FROM {routed("repaired")}
"""


def _report_rows(type_and_alias: str, values_by_report: dict[str, object]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS report, count(*) AS row_count, ({value})::{type_and_alias}
            FROM ({getattr(reports, name.upper())})"""
        for name, value in values_by_report.items()
    )


ANALYTICS_REPORT_RUN = _report_rows(
    "BIGINT AS column_count",
    {
        "table_health": 5,
        "hourly_ingestion": 7,
        "editor_segments": 9,
        "edit_wars": 7,
        "vandalism_risk": 9,
        "bot_vs_human": 8,
        "namespace_breakdown": 7,
        "dedup_audit": 5,
        "rolling_volume": 4,
        "dlq_errors": 5,
    },
)

NOTEBOOK_REPORT_RUN = _report_rows(
    "BOOLEAN AS passed",
    {
        "table_health": "NOT EXISTS (FROM wiki_dlq)",
        "null_profile": """sum(null_event_id + null_or_empty_title + null_or_empty_user
                               + null_timestamp + null_ingested_at + null_byte_delta) = 0""",
        "duplicate_rate": "sum(duplicate_rows) = 0",
        "bot_vs_human_brief": "NULL",
        "top_articles": "NULL",
        "editor_segments_brief": "NULL",
        "vandalism_risk_brief": "NULL",
        "hourly_ingestion_brief": "NULL",
        "namespace_breakdown_brief": "NULL",
        "headline_summary": "NULL",
    },
)
