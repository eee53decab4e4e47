-- Repaired new-visitor flags (DuckDB dialect) for every clean log: a device's
-- first log (by seq) fixes its first day (own day if it claims '1', else the day
-- before); a '1' on any other day becomes '0'.  Days are at UTC+8.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_log WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), l AS (
    SELECT seq, j->>'$.common.mid' AS mid, j->>'$.common.is_new' AS is_new,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           json_type(j->'$.page') = 'OBJECT' AS has_page, json_type(j->'$.start') = 'OBJECT' AS has_start
    FROM ch
), clean AS (
    SELECT *, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS day,
           strftime(make_timestamp((ts - 86400000 + 28800000) * 1000), '%Y-%m-%d') AS prev
    FROM l WHERE (coalesce(has_page, false) OR coalesce(has_start, false)) AND mid IS NOT NULL AND ts IS NOT NULL
), f AS (
    SELECT mid, arg_min({'n': is_new, 'd': day, 'p': prev}, seq) AS s FROM clean GROUP BY mid
)
SELECT c.seq, c.mid, c.ts, c.is_new AS is_new_raw,
       CASE WHEN c.is_new = '1' AND c.day <> (CASE WHEN f.s.n = '1' THEN f.s.d ELSE f.s.p END) THEN '0'
            ELSE c.is_new END AS is_new
FROM clean c JOIN f ON f.mid = c.mid
