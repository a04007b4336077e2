"""DuckDB reference implementations of the queries that can be expressed in plain SQL."""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best_first = 1 AS kept, text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_doc, doc_id AS id, text FROM documents
        UNION ALL SELECT false, item_id, text FROM benchmark)
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, id AS doc_id, words FROM texts WHERE is_doc
), phrases AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE NOT is_doc AND len(words) > 0
), windows AS (
    SELECT doc, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM phrases)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc, item_id, unnest(range(start, start + size)) AS word
        FROM windows JOIN phrases USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM places
), starts AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs
    FROM windows
), judged AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
), remains AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM judged WHERE NOT removed GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN remains USING (doc)
"""

FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), pieces AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS piece,
        row_number() OVER (
            PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text)) AS place
    FROM turns
), logged AS (
    SELECT conv_id, list((role, text) ORDER BY place) AS said FROM pieces GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS kept_id, len(said) AS n_turns, count(*) AS n_copies
    FROM logged
    WHERE NOT EXISTS (
        SELECT 1 FROM logged AS longer
        WHERE len(longer.said) > len(logged.said) AND longer.said[:len(logged.said)] = logged.said)
    GROUP BY said
), placed AS (
    SELECT *, (place - 1) // 1024 AS part,
        sum(length(piece)) OVER (PARTITION BY conv_id, (place - 1) // 1024 ORDER BY place)::BIGINT
            - 1 AS stop
    FROM pieces JOIN maximal ON conv_id IS NOT DISTINCT FROM kept_id
)
SELECT conv_id, part, n_turns, n_copies, string_agg(piece, '' ORDER BY place) AS text,
    concat('[', string_agg(
        printf('{"start":%d,"stop":%d}', stop - length(placed.text || '<|im_end|>'), stop), ','
        ORDER BY place) FILTER (role = 'assistant'), ']') AS trained_spans
FROM placed
GROUP BY conv_id, part, n_turns, n_copies
"""
