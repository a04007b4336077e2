"""Reference implementations of the reports in plain DuckDB SQL, used by the tests."""

from editlens.operators.duckdb_sql import ROUTED, SPACE, with_doc


def ratio(top: str, bottom: str, places: int) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero to ``places`` decimals."""
    top = f"({top})::HUGEINT"
    bottom = f"nullif(({bottom})::HUGEINT, 0)"
    scaled = f"(2 * abs({top}) * {10**places} + abs({bottom})) // (2 * abs({bottom}))"
    return f"((sign({top}) * sign({bottom}) * ({scaled}))::DOUBLE / {10**places})"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _percent(part: str, total: str, places: int) -> str:
    return ratio(f"100 * ({part})", total, places)


def _mean_delta(places: int) -> str:
    return ratio("sum(byte_delta)", "count(byte_delta)", places)


def _union_edit_tables(
    template: str, human: str = "wiki_edits", bot: str = "wiki_bot_edits"
) -> str:
    return " UNION ALL ".join(
        template.replace("$label", f"'{label}'").replace("$table", table)
        for label, table in ((human, "wiki_edits"), (bot, "wiki_bot_edits"))
    )


CHURN = "sum(abs(byte_delta))::BIGINT"

ALL_EDITS = """(
    SELECT 'wiki_edits' AS table_name, 'Human' AS editor_type, * FROM wiki_edits
    UNION ALL SELECT 'wiki_bot_edits', 'Bot', * FROM wiki_bot_edits)"""

_ALL_ROWS = f"""(
    SELECT table_name, ingested_at FROM {ALL_EDITS}
    UNION ALL SELECT 'wiki_dlq', ingested_at FROM wiki_dlq)"""

TABLE_HEALTH = f"""
SELECT table_name, count(ingested_at) AS total_rows, max(ingested_at) AS last_ingested,
       min(ingested_at) AS first_ingested, count(DISTINCT ingested_at::DATE) AS days_loaded
FROM unnest(['wiki_edits', 'wiki_bot_edits', 'wiki_dlq']) AS known(table_name)
LEFT JOIN {_ALL_ROWS} USING (table_name)
GROUP BY table_name
"""

NULL_PROFILE = f"""
SELECT count(*) AS total_rows,
       total_rows - count(event_id) AS null_event_id,
       total_rows - count(nullif(title, '')) AS null_or_empty_title,
       total_rows - count(nullif("user", '')) AS null_or_empty_user,
       total_rows - count(event_timestamp) AS null_timestamp,
       total_rows - count(ingested_at) AS null_ingested_at,
       total_rows - count(byte_delta) AS null_byte_delta,
       {_percent(count_if("user_is_anon"), "count(*)", 2)} AS anon_pct
FROM wiki_edits
"""

DUPLICATE_RATE = _union_edit_tables(f"""
SELECT $label AS table_name, count(*) AS total_rows, count(DISTINCT event_id) AS unique_event_ids,
       total_rows - unique_event_ids AS duplicate_rows,
       {_percent("duplicate_rows", "total_rows", 4)} AS duplicate_pct
FROM $table
""")

DEDUP_AUDIT = _union_edit_tables(f"""
SELECT $label AS table_name, {count_if("nth = 1")} AS total_rows,
       count(event_id) FILTER (nth = 1) AS unique_event_ids, max(nth) AS max_duplicates,
       {count_if("nth = 2")} AS events_with_duplicates
FROM (SELECT event_id, row_number() OVER (PARTITION BY event_id) AS nth FROM $table)
""")

REDELIVERY_AUDIT = f"""
SELECT event_id, {count_if("editor_type = 'Human'")} AS human_copies,
       {count_if("editor_type = 'Bot'")} AS bot_copies, count(DISTINCT window_start) AS windows,
       count(DISTINCT row(title, "user", byte_delta, comment, event_timestamp)) AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM {ALL_EDITS} GROUP BY event_id HAVING count(*) > 1
"""

DLQ_ERRORS = f"""
SELECT *, {_percent("occurrences", "SELECT count(*) FROM wiki_dlq", 2)} AS pct_of_errors
FROM (SELECT error, count(*), min(ingested_at), max(ingested_at) FROM wiki_dlq GROUP BY error)
     AS errors(error, occurrences, first_seen, last_seen)
ORDER BY occurrences DESC, error
"""


def _hourly_ingestion(places: int, limit: int) -> str:
    return f"""
    SELECT window_start, count(*) AS events_ingested, {count_if("user_is_anon")} AS anon_edits,
           {count_if("NOT user_is_anon")} AS registered_edits, {count_if("is_minor")} AS minor_edits,
           {_mean_delta(places)} AS avg_byte_delta, {CHURN} AS total_bytes_changed
    FROM wiki_edits GROUP BY 1 HAVING count(window_start) > 0 ORDER BY 1 DESC LIMIT {limit}"""


HOURLY_INGESTION = _hourly_ingestion(2, 48)

HOURLY_INGESTION_BRIEF = f"""
SELECT * EXCLUDE (total_bytes_changed) FROM ({_hourly_ingestion(1, 24)}) ORDER BY 1 DESC
"""

INGESTION_GAPS = """
WITH gaps AS (
    SELECT lag(hour) OVER (ORDER BY hour) + INTERVAL 1 HOUR AS gap_start, hour AS gap_end
    FROM (SELECT DISTINCT date_trunc('hour', window_start) AS hour FROM wiki_edits)
    QUALIFY gap_start < gap_end
)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours,
       count(*) FILTER (state = 'failed') AS failed_runs,
       missing_hours - count(DISTINCT date_trunc('hour', execution_time)) AS hours_without_run
FROM gaps LEFT JOIN load_runs ON execution_time >= gap_start AND execution_time < gap_end
GROUP BY gap_start, gap_end
"""

RUN_LOG_AUDIT = f"""
SELECT window_start, count(succeeded) AS runs, {count_if("succeeded")} AS successful_runs,
       count(*) - runs AS stored_rows,
       if(stored_rows = 0, if(successful_runs = 0, 'not loaded', 'success without rows'),
          if(successful_runs = 0, 'rows without success', 'loaded')) AS finding
FROM (SELECT window_start, NULL AS succeeded FROM {ALL_EDITS} WHERE window_start IS NOT NULL
      UNION ALL
      SELECT date_trunc('hour', execution_time), (state = 'success') IS TRUE FROM load_runs)
GROUP BY window_start
"""


def _seconds_between(start: str, end: str) -> str:
    return f"date_sub('second', date_trunc('second', {start}), date_trunc('second', {end}))"


INGESTION_LAG = f"""
SELECT table_name, event_date, total_rows, late_rows,
       lags[(total_rows * 50 + 99) // 100] AS median_lag_seconds,
       lags[(total_rows * 95 + 99) // 100] AS p95_lag_seconds, lags[-1] AS max_lag_seconds
FROM (SELECT table_name, event_timestamp::DATE AS event_date, count(*) AS total_rows,
             {count_if("window_start > event_timestamp")} AS late_rows,
             list_sort(list({_seconds_between("event_timestamp", "ingested_at")})) AS lags
      FROM {ALL_EDITS} WHERE event_timestamp IS NOT NULL GROUP BY ALL)
"""

ROUTE_COUNTS = (
    f"SELECT run_id, ingested_at, route, count(*) AS n_rows FROM {ROUTED} GROUP BY ALL"
)

CLASSIFY_BOTS = f"""
SELECT "user", count(*) AS total_changes, contains(lower("user"), 'bot') AS name_matches,
       {count_if("flagged")} AS flagged_changes,
       {count_if("has_bot_key AND NOT flagged")} AS ignored_flags,
       if(name_matches, total_changes, flagged_changes) AS bot_changes
FROM {ROUTED} WHERE route <> 'dlq' GROUP BY "user"
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH objects AS (SELECT doc, ingested_at FROM {with_doc("raw_changes")} WHERE doc IS NOT NULL)
SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS occurrences, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       100 * count(*) / (SELECT count(*) FROM objects) AS pct_of_objects
FROM objects, json_each(doc) AS member GROUP BY 1, 2
"""


def _bot_vs_human(places: int) -> str:
    template = f"""
    SELECT $label AS editor_type, count(DISTINCT "user") AS total_editors, count(*) AS total_edits,
           {ratio("total_edits", "total_editors", places)} AS avg_edits_per_editor,
           count(DISTINCT title) AS total_articles_touched, {_mean_delta(2)} AS avg_byte_delta,
           {count_if("is_minor")} AS total_minor_edits,
           {_percent("total_minor_edits", "total_edits", places)} AS minor_edit_pct
    FROM $table"""
    return _union_edit_tables(template, "Human", "Bot")


BOT_VS_HUMAN = _bot_vs_human(2)

BOT_VS_HUMAN_BRIEF = _bot_vs_human(1)

NAMESPACE_BREAKDOWN = f"""
SELECT namespace, coalesce(name, 'Other') AS namespace_name, count(*) AS total_edits,
       count(DISTINCT "user") AS unique_editors, count(DISTINCT title) AS unique_pages,
       {_mean_delta(2)} AS avg_byte_delta,
       {_percent("count(*)", "SELECT count(*) FROM wiki_edits", 2)} AS pct_of_total
FROM wiki_edits LEFT JOIN (
    VALUES (0, 'Article'), (1, 'Talk'), (2, 'User'), (3, 'User Talk'), (4, 'Wikipedia'),
           (6, 'File'), (10, 'Template'), (14, 'Category'), (100, 'Portal')
) AS known(number, name) ON number = namespace
GROUP BY namespace, name ORDER BY total_edits DESC, namespace
"""

NAMESPACE_BREAKDOWN_BRIEF = f"""
SELECT namespace, if(namespace IN (6, 100), 'Other', namespace_name) AS namespace_name,
       total_edits, unique_editors, pct_of_total
FROM ({NAMESPACE_BREAKDOWN}) ORDER BY total_edits DESC, namespace
"""

HEADLINE_SUMMARY = f"""
SELECT count(*) AS total_human_edits, count(DISTINCT "user") AS unique_human_editors,
       count(DISTINCT title) AS unique_articles_touched,
       {count_if("user_is_anon")} AS anonymous_edits,
       {_percent("anonymous_edits", "count(*)", 1)} AS anon_pct,
       {count_if("is_minor")} AS minor_edits, {_percent("minor_edits", "count(*)", 1)} AS minor_pct,
       {_mean_delta(1)} AS avg_byte_delta,
       greatest(max(byte_delta), -min(byte_delta)) AS largest_single_edit
FROM wiki_edits
"""

DASHBOARD_ACTIVITY_TOTALS = f"""
SELECT editor_type, event_date, namespace, grouping(editor_type) = 1 AS all_types,
       grouping(event_date) = 1 AS all_dates, grouping(namespace) = 1 AS all_namespaces,
       count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
       count(DISTINCT title) AS unique_pages, {CHURN} AS total_churn
FROM (SELECT *, event_timestamp::DATE AS event_date FROM {ALL_EDITS})
GROUP BY CUBE (editor_type, event_date, namespace) HAVING count(*) > 0
"""

_REGISTERED = (
    """(SELECT * FROM wiki_edits WHERE NOT user_is_anon AND "user" IS NOT NULL)"""
)
_SEGMENTS = "['Power Editor', 'Active Editor', 'Casual Editor', 'Infrequent Editor']"

EDITOR_PROFILES = f"""
SELECT row_number() OVER busiest AS rank, "user", count(*) AS total_edits,
       count(DISTINCT title) AS unique_articles,
       sum(byte_delta)::BIGINT AS net_bytes_contributed, {CHURN} AS total_bytes_touched,
       {count_if("is_minor")} AS minor_edits, {count_if("byte_delta < -1000")} AS large_deletions,
       {count_if("byte_delta > 1000")} AS large_additions,
       min(event_timestamp) AS first_edit, max(event_timestamp) AS last_edit,
       {_SEGMENTS}[ntile(4) OVER busiest] AS editor_segment
FROM {_REGISTERED} GROUP BY "user" WINDOW busiest AS (ORDER BY count(*) DESC, "user")
"""

EDITOR_SEGMENTS = f"""
SELECT * EXCLUDE (total_bytes_touched, first_edit, last_edit)
FROM ({EDITOR_PROFILES}) ORDER BY rank LIMIT 50
"""

EDITOR_SEGMENTS_BRIEF = f"""
SELECT * EXCLUDE (large_deletions, large_additions)
         RENAME (net_bytes_contributed AS net_bytes, editor_segment AS segment)
FROM ({EDITOR_SEGMENTS}) ORDER BY rank LIMIT 20
"""

EDITOR_SEGMENT_MOVES = f"""
WITH placed AS (
    SELECT week, "user",
           {_SEGMENTS}[ntile(4) OVER (PARTITION BY week ORDER BY count(*) DESC, "user")] AS name
    FROM (SELECT date_trunc('week', event_timestamp)::DATE AS week, "user" FROM {_REGISTERED})
    WHERE week IS NOT NULL GROUP BY week, "user"
), moves AS (
    SELECT coalesce(now.week, was.week + 7) AS week_start,
           coalesce(was.name, 'Inactive') AS previous_segment,
           coalesce(now.name, 'Inactive') AS segment
    FROM placed AS now FULL JOIN placed AS was
      ON now."user" = was."user" AND now.week = was.week + 7
)
SELECT *, count(*) AS editors FROM moves
WHERE week_start > (SELECT min(week) FROM placed) AND week_start <= (SELECT max(week) FROM placed)
GROUP BY ALL
"""

_SCORED_ARTICLES = f"""(
    SELECT *, total_edits / nullif(unique_editors, 0) * total_churn / nullif(net, 0) AS exact,
           {ratio("total_edits::HUGEINT * total_churn", "unique_editors * net", 2)} AS shown,
           CASE WHEN shown > 1000 THEN 'High Risk — Edit War' WHEN shown > 100 THEN 'Contested'
                ELSE if(unique_editors = 1, 'Single Editor', 'Normal') END AS article_status
    FROM (SELECT title, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
                 {CHURN} AS total_churn, {count_if("byte_delta < 0")} AS reverts_approx,
                 min(event_timestamp) AS first_edit, max(event_timestamp) AS last_edit,
                 sum(byte_delta) + count(byte_delta) AS net
          FROM wiki_edits WHERE namespace = 0 GROUP BY title)
    WHERE total_edits >= 3)"""

ARTICLE_PROFILES = f"""
SELECT * EXCLUDE (net, shown) RENAME (exact AS edit_war_score) FROM {_SCORED_ARTICLES}
"""

EDIT_WARS = f"""
SELECT * EXCLUDE (first_edit, last_edit, net, exact) RENAME (shown AS edit_war_score)
FROM {_SCORED_ARTICLES} ORDER BY shown DESC NULLS LAST, title LIMIT 25
"""

TOP_ARTICLES = f"""
SELECT title, count(*) AS total_edits, count(DISTINCT "user") AS unique_editors,
       {CHURN} AS total_churn, {_mean_delta(1)} AS avg_byte_delta,
       {count_if("byte_delta < 0")} AS deletion_edits, {count_if("byte_delta > 0")} AS addition_edits
FROM wiki_edits WHERE namespace = 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

_TIMED_ARTICLE_EDITS = (
    "(FROM wiki_edits WHERE namespace = 0 AND event_timestamp IS NOT NULL)"
)

TRENDING_ARTICLES = f"""
WITH daily AS (
    SELECT event_timestamp::DATE AS event_date, title, count(*) AS edits
    FROM {_TIMED_ARTICLE_EDITS} GROUP BY ALL
), compared AS (
    SELECT now.event_date, now.title, now.edits AS total_edits,
           coalesce(was.edits, 0) AS previous_edits, total_edits - previous_edits AS increase
    FROM daily AS now LEFT JOIN daily AS was
      ON was.title = now.title AND was.event_date = now.event_date - 1
)
SELECT event_date, title,
       row_number() OVER (PARTITION BY event_date ORDER BY increase DESC, title) AS rank,
       total_edits, previous_edits, increase
FROM compared WHERE increase > 0 QUALIFY rank <= 20
"""

_DAY = "RANGE (INTERVAL 24 HOUR - INTERVAL 1 MICROSECOND) PRECEDING"

EDIT_WAR_BURSTS = f"""
SELECT DISTINCT ON (title) * FROM (
    SELECT title, min(event_timestamp) OVER span AS first_edit, event_timestamp AS last_edit,
           count(*) OVER span AS total_edits, count(DISTINCT "user") OVER span AS unique_editors,
           {count_if("byte_delta < 0")} OVER span AS reverts_approx,
           (sum(abs(byte_delta)) OVER span)::BIGINT AS total_churn
    FROM {_TIMED_ARTICLE_EDITS}
    WINDOW span AS (PARTITION BY title ORDER BY event_timestamp {_DAY}))
WHERE total_edits >= 3 ORDER BY title, total_edits DESC, last_edit
"""


def scored_deletions(source: str, comment: str = "comment") -> str:
    """Return SQL for the deletions in ``source`` with their signals, risk score and risk level."""
    return f"""(
    SELECT *, (byte_delta < -5000)::BIGINT AS large_deletion,
           (is_minor IS TRUE AND byte_delta < -1000)::BIGINT AS hidden_deletion,
           (user_is_anon IS TRUE)::BIGINT AS anon_deletion,
           (regexp_full_match({comment}, '{SPACE}*') IS TRUE)::BIGINT AS no_comment,
           3 * large_deletion + 2 * hidden_deletion + 2 * anon_deletion + no_comment AS risk_score,
           ['LOW', 'LOW', 'MEDIUM', 'HIGH', 'HIGH', 'CRITICAL'][least(risk_score, 5) + 1]
               AS risk_level
    FROM {source} WHERE byte_delta < -500)"""


def top_risk_deletions(
    source: str, limit: int, comment: str = "comment", id_column: str = "event_id,"
) -> str:
    return f"""
    SELECT {id_column} title, "user", user_is_anon, byte_delta, comment, event_timestamp,
           risk_score, risk_level
    FROM {scored_deletions(source, comment)} WHERE risk_level <> 'LOW'
    ORDER BY risk_score DESC, byte_delta, event_id, title, "user", user_is_anon, comment,
             event_timestamp
    LIMIT {limit}"""


VANDALISM_RISK = top_risk_deletions("wiki_edits", 50)

VANDALISM_RISK_BRIEF = top_risk_deletions(
    "wiki_edits", 20, "coalesce(comment, '')", id_column=""
)

VANDALISM_SIGNALS = f"""
WITH counted AS (
    SELECT *, if("user" IS NULL OR event_timestamp IS NULL, NULL,
                 rank() OVER (PARTITION BY "user" ORDER BY event_timestamp) - 1) AS prior_edits
    FROM wiki_edits
)
SELECT event_id, title, "user", byte_delta, event_timestamp, large_deletion, hidden_deletion,
       anon_deletion, no_comment, risk_score, risk_level, prior_edits
FROM {scored_deletions("counted")}
"""

VANDALISM_RULE_ACCURACY = f"""
WITH decided AS MATERIALIZED (
    SELECT is_vandalism, risk_score, coalesce(risk_score, -1) AS height
    FROM (SELECT DISTINCT ON (revision_id) * FROM patrol_labels WHERE is_vandalism IS NOT NULL
          ORDER BY reviewed_at DESC, is_vandalism DESC)
    SEMI JOIN wiki_edits USING (revision_id)
    LEFT JOIN (SELECT revision_id, max(risk_score) AS risk_score
               FROM {scored_deletions("wiki_edits")} GROUP BY 1) USING (revision_id)
)
SELECT bar.risk_score, {count_if("decided.height = bar.height")} AS revisions,
       {count_if("decided.height = bar.height AND is_vandalism")} AS vandalism,
       {_percent(count_if("is_vandalism"), "count(*)", 2)} AS precision_pct,
       {_percent(count_if("is_vandalism"), "SELECT count(*) FROM decided WHERE is_vandalism", 2)}
           AS recall_pct
FROM (SELECT DISTINCT risk_score, height FROM decided) AS bar
JOIN decided ON decided.height >= bar.height
GROUP BY bar.risk_score
"""

REVERT_PAIRS = f"""
SELECT *, lag(revision_id) OVER history AS reverted_revision_id,
       lag("user") OVER history AS reverted_user,
       lag(event_timestamp) OVER history AS reverted_timestamp
FROM (SELECT DISTINCT title, event_timestamp, revision_id, "user", byte_delta FROM {ALL_EDITS})
WHERE COLUMNS(*) IS NOT NULL
WINDOW history AS (PARTITION BY title ORDER BY event_timestamp, revision_id, "user", byte_delta)
QUALIFY byte_delta <> 0 AND byte_delta = -lag(byte_delta) OVER history
"""

REVERT_LIMIT_BREACHES = f"""
SELECT DISTINCT ON (title, "user") * FROM (
    SELECT title, "user", event_timestamp AS last_revert,
           count(*) OVER (PARTITION BY title, "user" ORDER BY event_timestamp {_DAY}) AS reverts
    FROM ({REVERT_PAIRS}) WHERE "user" <> reverted_user)
WHERE reverts > 3 ORDER BY reverts DESC, last_revert
"""

_REVERTS_OF_OTHERS = f"""(
    SELECT "user" AS winner, reverted_user AS loser FROM ({REVERT_PAIRS}) WHERE winner <> loser)"""

REVERT_CONFLICT_GROUPS = f"""
WITH RECURSIVE reverts AS MATERIALIZED {_REVERTS_OF_OTHERS},
rivals(one, other) AS MATERIALIZED (
    SELECT winner, loser FROM reverts INTERSECT SELECT loser, winner FROM reverts
), reach(one, other) AS (
    SELECT one, one FROM rivals
    UNION
    SELECT rivals.one, reach.other FROM rivals JOIN reach ON rivals.other = reach.one
    WHERE reach.other < rivals.one
)
SELECT one AS "user", group_id, count(*) OVER (PARTITION BY group_id) AS group_size, opponents
FROM (SELECT one, min(other) AS group_id FROM reach GROUP BY one)
JOIN (SELECT one, count(*) AS opponents FROM rivals GROUP BY one) USING (one)
"""

_INFLUENCE_STEPS = "".join(f""", step{step + 1} AS MATERIALIZED (
    SELECT "user", reverts_made, reverts_received, people,
           0.15 / people + 0.85 * (coalesce(gain, 0)
               + sum(if(reverts_received = 0, influence, 0)) OVER () / people) AS influence
    FROM step{step} LEFT JOIN (
        SELECT winner, sum(influence / reverts_received) AS gain
        FROM reverts JOIN step{step} ON loser = "user" GROUP BY winner
    ) ON winner = "user")""" for step in range(20))

EDITOR_INFLUENCE = f"""
WITH reverts AS MATERIALIZED {_REVERTS_OF_OTHERS}, step0 AS MATERIALIZED (
    SELECT "user", {count_if("won")} AS reverts_made, {count_if("NOT won")} AS reverts_received,
           count(*) OVER () AS people, 1 / count(*) OVER () AS influence
    FROM (SELECT winner AS "user", true AS won FROM reverts
          UNION ALL SELECT loser, false FROM reverts)
    GROUP BY "user"
){_INFLUENCE_STEPS}
SELECT * EXCLUDE (people) FROM step20
"""

DELETION_REPAIR_TIMES = f"""
SELECT DISTINCT ON (cut.title, deleted_at, cut.byte_delta)
       cut.title, cut.event_timestamp AS deleted_at, cut.byte_delta,
       fix.event_timestamp AS repaired_at, fix.editor_type AS repaired_by,
       {_seconds_between("deleted_at", "repaired_at")} AS repair_seconds
FROM wiki_edits AS cut LEFT JOIN {ALL_EDITS} AS fix
  ON fix.title = cut.title AND fix.byte_delta = -cut.byte_delta
 AND fix.event_timestamp > cut.event_timestamp
WHERE cut.byte_delta < -500 AND cut.event_timestamp IS NOT NULL
ORDER BY repaired_at, repaired_by
"""

_HOURS = """(
    SELECT date_trunc('hour', event_timestamp) AS hour_bucket, count(*) AS edits_in_hour
    FROM wiki_edits GROUP BY 1 HAVING hour_bucket IS NOT NULL)"""

ROLLING_VOLUME = f"""
SELECT hour_bucket, edits_in_hour, list_sum(frame)::BIGINT AS rolling_6hr_total,
       {ratio("list_sum(frame)", "len(frame)", 2)} AS rolling_6hr_avg
FROM (SELECT *, list(edits_in_hour) OVER (ORDER BY hour_bucket ROWS 5 PRECEDING) AS frame
      FROM {_HOURS})
ORDER BY 1 DESC LIMIT 48
"""

VOLUME_ANOMALIES = f"""
WITH every_hour AS (
    SELECT hour_bucket, coalesce(edits_in_hour, 0) AS edits_in_hour
    FROM (SELECT unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR))
          FROM {_HOURS}) AS calendar(hour_bucket)
    LEFT JOIN {_HOURS} USING (hour_bucket)
)
SELECT *, median(edits_in_hour) OVER (PARTITION BY hour(hour_bucket)) AS usual_edits,
       CASE WHEN edits_in_hour > 2 * usual_edits THEN 'surge'
            WHEN edits_in_hour < usual_edits / 2 THEN 'drop' ELSE 'normal' END AS status
FROM every_hour
"""

SQL_OVER_VIEWS = f"""
SELECT ingested_at::DATE AS load_date, {count_if("table_name = 'wiki_edits'")} AS human_rows,
       {count_if("table_name = 'wiki_bot_edits'")} AS bot_rows,
       {count_if("table_name = 'wiki_dlq'")} AS dlq_rows,
       100 * bot_rows / nullif(human_rows + bot_rows, 0) AS bot_pct
FROM {_ALL_ROWS} GROUP BY 1
"""
