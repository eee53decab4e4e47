-- Daily active logged-in users and those back after 8+ days away (DuckDB dialect),
-- over clean page logs.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_log WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), l AS (
    SELECT j->>'$.common.uid' AS uid, j->>'$.common.mid' AS mid,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           coalesce(json_type(j->'$.page') = 'OBJECT', false) AS has_page,
           coalesce(json_type(j->'$.start') = 'OBJECT', false) AS has_start
    FROM ch
), a AS (
    SELECT DISTINCT uid, CAST(make_timestamp((ts + 28800000) * 1000) AS DATE) AS d
    FROM l WHERE has_page AND NOT has_start AND mid IS NOT NULL AND ts IS NOT NULL AND uid IS NOT NULL
), p AS (
    SELECT *, lag(d) OVER (PARTITION BY uid ORDER BY d) AS prev FROM a
)
SELECT strftime(d, '%Y-%m-%d') AS view_date, count(*) AS uu_ct,
       count(*) FILTER (WHERE prev IS NOT NULL AND d - prev >= 8) AS back_ct
FROM p GROUP BY d
