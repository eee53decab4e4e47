-- Visit sessions per (mid, sid) of clean page logs (DuckDB dialect).
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_log WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), l AS (
    SELECT seq, j,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           coalesce(json_type(j->'$.page') = 'OBJECT', false) AS has_page,
           coalesce(json_type(j->'$.start') = 'OBJECT', false) AS has_start
    FROM ch
), p AS (
    SELECT seq, ts, j->>'$.common.mid' AS mid, j->>'$.common.sid' AS sid, j->>'$.page.page_id' AS page_id,
           j->>'$.page.last_page_id' AS last_page_id,
           CASE WHEN regexp_full_match(j->>'$.page.during_time', '-?[0-9]+')
                THEN TRY_CAST(j->>'$.page.during_time' AS BIGINT) END AS dur
    FROM l WHERE has_page AND NOT has_start AND j->>'$.common.mid' IS NOT NULL AND ts IS NOT NULL
)
SELECT mid, sid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS page_count,
       coalesce(sum(dur), 0) AS duration_sum, arg_min(page_id, (ts, seq)) AS entry_page,
       count(*) FILTER (WHERE last_page_id IS NULL) AS new_sessions
FROM p WHERE sid IS NOT NULL GROUP BY mid, sid
