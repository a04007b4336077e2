"""DuckDB reference queries for testing the paginated source and the archive."""

from editlens.operators.duckdb_sql import (
    EDIT_COLUMNS,
    ROUTED,
    integer,
    kind,
    text,
    with_doc,
)

_USABLE_PAGES = f"""(
    SELECT * EXCLUDE (body, doc), nullif({text("continue.rccontinue")}, '') AS next_cursor,
           if({kind("query.recentchanges")} = 'ARRAY',
              json_extract(doc, '$.query.recentchanges[*]'), []) AS elements
    FROM {with_doc("api_pages", "body")}
    WHERE http_status = 200 AND doc IS NOT NULL)"""

_FOLLOWED_PAGES = f"""(
    WITH RECURSIVE page AS MATERIALIZED (
        SELECT * FROM {_USABLE_PAGES}
        QUALIFY row_number() OVER (PARTITION BY fetch_id, request_cursor ORDER BY response_id) = 1
    ), followed AS (
        SELECT 1::BIGINT AS page_no, * FROM page WHERE request_cursor IS NULL
        UNION ALL
        SELECT page_no + 1, page.*
        FROM followed JOIN page
          ON page.fetch_id = followed.fetch_id AND page.request_cursor = followed.next_cursor
        WHERE page_no < 20
    )
    SELECT * FROM followed)"""


def _unnest_changes(pages: str) -> str:
    return f"""(
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1) AS position,
           unnest(list_transform(elements, lambda e: coalesce(e::VARCHAR, 'null'))) AS payload
    FROM {pages})"""


UNPACKED_CHANGES = _unnest_changes(_USABLE_PAGES)
FOLLOWED_CHANGES = _unnest_changes(_FOLLOWED_PAGES)

UNPACK_PAGES = f"""
SELECT response_id, position, run_id, window_start, ingested_at,
       {integer("rcid")} AS rcid, {text("title")} AS title, payload
FROM {with_doc(UNPACKED_CHANGES)}
"""

RECENT_CHANGES_SOURCE = f"""
SELECT fetch_id, page_no, position, response_id, run_id, window_start, ingested_at,
       {integer("rcid")} AS rcid, payload
FROM {with_doc(FOLLOWED_CHANGES)}
"""

FETCH_AUDIT = f"""
WITH walked AS (
    SELECT fetch_id, count(*) AS pages, sum(len(elements)) AS changes,
           count(DISTINCT response_id) AS used, last(next_cursor ORDER BY page_no) AS wanted
    FROM {_FOLLOWED_PAGES} GROUP BY fetch_id
)
SELECT fetch_id, coalesce(pages, 0) AS pages_read, coalesce(changes, 0)::BIGINT AS changes_read,
       count(*) AS saved_responses, count(*) - coalesce(used, 0) AS unused_responses,
       CASE WHEN pages > 0 AND wanted IS NULL THEN 'complete'
            WHEN pages = 20 THEN 'capped'
            WHEN bool_or(request_cursor IS NOT DISTINCT FROM wanted) THEN 'failed'
            ELSE 'missing' END AS outcome
FROM api_pages LEFT JOIN walked USING (fetch_id)
GROUP BY fetch_id, pages, changes, used, wanted
"""

NDJSON_ARCHIVE = f"""
SELECT window_start::DATE AS ds, regexp_replace(run_id, '[:+]', '_', 'g') AS run_name,
       {EDIT_COLUMNS}
FROM {ROUTED} WHERE route <> 'dlq'
"""
