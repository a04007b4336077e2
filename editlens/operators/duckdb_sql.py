"""Independent DuckDB SQL reference implementations of the load steps, used by the tests.

The helpers build SQL fragments shared by the reference queries in other packages.
"""

EDIT_COLUMNS = """event_id, revision_id, wiki, title, normalized_title, namespace, event_type,
    "user", user_is_anon, byte_delta, is_minor, comment, server_name, event_timestamp,
    publisher_ts, ingested_at, window_start"""

SPACE = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"


def json_object(expr: str) -> str:
    return f"if(json_valid({expr}), if(json_type({expr}) = 'OBJECT', {expr}::JSON, NULL), NULL)"


def kind(key: str) -> str:
    return f"json_type(doc, '$.{key}')"


def text(key: str) -> str:
    return f"if({kind(key)} = 'VARCHAR', doc ->> '$.{key}', NULL)"


def integer(key: str) -> str:
    return (
        f"if({kind(key)} IN ('BIGINT', 'UBIGINT'), (doc ->> '$.{key}')::BIGINT, NULL)"
    )


def flag(key: str) -> str:
    return f"if({kind(key)} = 'BOOLEAN', (doc ->> '$.{key}')::BOOLEAN, NULL)"


def time(key: str) -> str:
    parsed = f"try_strptime({text(key)}, '%Y-%m-%dT%H:%M:%SZ')"
    round_trips = f"strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {text(key)}"
    return f"if({round_trips} AND year({parsed}) > 0, {parsed}, NULL)"


def falsy(key: str) -> str:
    falsy_literals = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""
    return f"coalesce(json_extract(doc, '$.{key}')::VARCHAR IN {falsy_literals}, true)"


def with_doc(source: str, column: str = "payload") -> str:
    return f"(SELECT *, {json_object(column)} AS doc FROM {source})"


def routed(source: str) -> str:
    """Build a subquery that adds the route, error and edit record columns to ``source``."""
    extractors = {"title": text, "oldlen": integer, "newlen": integer, "comment": text}
    extractors |= {"user": text, "revid": integer, "ns": integer}
    type_error_clauses = " ".join(
        f"WHEN {extract(key)} IS NULL AND NOT {falsy(key)} THEN 'invalid field type: {key}'"
        for key, extract in extractors.items()
    )
    return f"""(
    SELECT * EXCLUDE (doc),
        CASE WHEN doc IS NULL THEN 'not a JSON object'
             WHEN {falsy("title")} OR {falsy("timestamp")} OR {falsy("user")}
                 THEN 'missing required fields'
             {type_error_clauses}
             WHEN {time("timestamp")} IS NULL THEN 'invalid timestamp' END AS error,
        {text("user")} AS "user",
        {kind("bot")} IS NOT NULL AS has_bot_key,
        NOT {falsy("bot")} AS flagged,
        CASE WHEN error IS NOT NULL THEN 'dlq'
             WHEN flagged OR contains(lower("user"), 'bot') THEN 'bot' ELSE 'human' END AS route,
        CASE WHEN {kind("rcid")} = 'NULL' THEN 'None'
             ELSE coalesce(doc ->> '$.rcid', '') END AS event_id,
        {integer("revid")} AS revision_id,
        'enwiki' AS wiki,
        {text("title")} AS title,
        regexp_replace(title, '^{SPACE}+|{SPACE}+$', '', 'g') AS normalized_title,
        {integer("ns")} AS namespace,
        if({kind("type")} IS NULL, '', {text("type")}) AS event_type,
        {falsy("userid")} AND coalesce({kind("userid")} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
            AS user_is_anon,
        coalesce({integer("newlen")}, 0) - coalesce({integer("oldlen")}, 0) AS byte_delta,
        {kind("minor")} IS NOT NULL AS is_minor,
        substring(coalesce({text("comment")}, ''), 1, 500) AS comment,
        'en.wiki.example' AS server_name,
        {time("timestamp")} AS event_timestamp,
        ingested_at AS publisher_ts
    FROM {with_doc(source)})"""


def latest(source: str, keys: str = "event_id") -> str:
    """Build a subquery that selects the latest record for each event in ``source``."""
    sort_columns = [
        "ingested_at",
        "window_start",
        "revision_id",
        *EDIT_COLUMNS.split(","),
    ]
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"""(SELECT * FROM {source}
                QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"""


ROUTED = routed("raw_changes")

PARSE_CHANGES = f"""
SELECT delivery_id, doc IS NOT NULL AS is_object,
       {integer("rcid")} AS rcid, {integer("revid")} AS revid, {integer("ns")} AS ns,
       {integer("userid")} AS userid, {integer("oldlen")} AS oldlen, {integer("newlen")} AS newlen,
       {text("title")} AS title, {text("user")} AS "user", {text("comment")} AS comment,
       {text("type")} AS change_type, {text("timestamp")} AS timestamp_text,
       if(is_object, {kind("minor")} IS NOT NULL, NULL) AS has_minor,
       if(is_object, NOT {falsy("bot")}, NULL) AS bot_flag
FROM {with_doc("raw_changes")}
"""

VALIDATE_CHANGES = f"""
SELECT delivery_id, NOT (missing_title OR missing_timestamp OR missing_user) AS is_valid,
       * EXCLUDE (delivery_id)
FROM (SELECT delivery_id, {falsy("title")} AS missing_title,
             {falsy("timestamp")} AS missing_timestamp, {falsy("user")} AS missing_user
      FROM {with_doc("raw_changes")})
"""

ROUTE_CHANGES = f"SELECT delivery_id, route, error FROM {ROUTED}"

ENRICH_EDITS = f"SELECT delivery_id, {EDIT_COLUMNS} FROM {ROUTED} WHERE route <> 'dlq'"

REJECTED_CHANGES = f"""
SELECT delivery_id, payload AS raw_payload, error, ingested_at FROM {ROUTED} WHERE route = 'dlq'
"""

DLQ_MISSING_FIELDS = f"{REJECTED_CHANGES} AND error = 'missing required fields'"

DLQ_MALFORMED = f"{REJECTED_CHANGES} AND error <> 'missing required fields'"

SELECT_HOUR_WINDOW = f"""
WITH changes AS (
    SELECT delivery_id, window_start AS landed_in, {time("timestamp")} AS event_timestamp
    FROM {with_doc("raw_changes")}
    WHERE coalesce({text("type")}, '') IN ('', 'edit', 'new')
), runs AS (SELECT run_id, date_trunc('hour', execution_time) AS window_start FROM load_runs)
SELECT run_id, delivery_id, window_start, event_timestamp
FROM runs JOIN changes ON event_timestamp BETWEEN window_start AND window_start + INTERVAL 1 HOUR
UNION ALL
SELECT run_id, delivery_id, window_start, event_timestamp
FROM runs JOIN changes ON landed_in = window_start AND event_timestamp IS NULL
"""

CAP_PER_WINDOW = f"""
SELECT delivery_id, window_start,
       row_number() OVER (
           PARTITION BY window_start
           ORDER BY event_timestamp DESC NULLS LAST, rcid DESC NULLS LAST, delivery_id
       ) AS recency_rank,
       event_timestamp, rcid
FROM (SELECT *, {time("timestamp")} AS event_timestamp, {integer("rcid")} AS rcid
      FROM {with_doc("raw_changes")})
QUALIFY recency_rank <= 10000
"""

DEDUP_LATEST = f"SELECT * FROM {latest('wiki_edits')}"
