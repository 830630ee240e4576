"""DuckDB reference queries over a ``documents`` view, used by tests to check the results that SQL can express."""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        AS passage
    FROM words
),
counted AS (
    SELECT row_no, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
"""

# DuckDB has no CRC-32 function, so the held-out ids are read from a ``held_out_ids`` table.
UNIGRAM_SCORES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, doc_id IN (FROM held_out_ids) IS TRUE AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
),
tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS occurrences FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(occurrences), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(occurrences) AS n_known, train_tokens,
    sum(log10((coalesce(occurrences, 0) + 0.1) / (train_tokens + 0.1 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
"""

BASE_LICENSE_NOTICES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
labelled AS (
    SELECT row_no, place, CASE word || ' ' || lead(word) OVER reading
        WHEN 'gnu general' THEN
            if(lead(word, 2) OVER reading = 'public' AND lead(word, 3) OVER reading = 'license', 'gpl', NULL)
        WHEN 'apache license' THEN 'apache' WHEN 'cc by' THEN 'cc-by' WHEN 'mit license' THEN 'mit' END AS label
    FROM words
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN labelled USING (row_no)
GROUP BY row_no, doc_id
"""
