-- Daily traffic per version, channel, area and repaired new-visitor flag (DuckDB dialect),
-- over page records as in page_records.sql.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_log WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), l AS (
    SELECT seq, j, j->>'$.common.mid' AS mid, j->>'$.common.is_new' AS is_new,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           coalesce(json_type(j->'$.page') = 'OBJECT', false) AS has_page,
           coalesce(json_type(j->'$.start') = 'OBJECT', false) AS has_start
    FROM ch
), clean AS (
    SELECT *, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS day,
           strftime(make_timestamp((ts - 86400000 + 28800000) * 1000), '%Y-%m-%d') AS prev
    FROM l WHERE (has_page OR has_start) AND mid IS NOT NULL AND ts IS NOT NULL
), f AS (
    SELECT mid, arg_min({'n': is_new, 'd': day, 'p': prev}, seq) AS s FROM clean GROUP BY mid
), pages AS (
SELECT c.seq, c.mid, c.j->>'$.common.uid' AS uid, c.j->>'$.common.ch' AS ch, c.j->>'$.common.ar' AS ar,
       c.j->>'$.common.vc' AS vc,
       CASE WHEN c.is_new = '1' AND c.day <> (CASE WHEN f.s.n = '1' THEN f.s.d ELSE f.s.p END) THEN '0'
            ELSE c.is_new END AS is_new,
       c.j->>'$.common.sid' AS sid, c.j->>'$.page.page_id' AS page_id,
       c.j->>'$.page.last_page_id' AS last_page_id, c.j->>'$.page.item' AS item,
       c.j->>'$.page.item_type' AS item_type,
       CASE WHEN regexp_full_match(c.j->>'$.page.during_time', '-?[0-9]+')
            THEN TRY_CAST(c.j->>'$.page.during_time' AS BIGINT) END AS during_time,
       c.ts
FROM clean c JOIN f ON f.mid = c.mid
WHERE c.has_page AND NOT c.has_start

)
SELECT strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS view_date, vc, ch, ar, is_new,
       count(DISTINCT mid) AS uv_ct, count(*) FILTER (WHERE last_page_id IS NULL) AS sv_ct, count(*) AS pv_ct,
       coalesce(sum(during_time), 0) AS dur_sum
FROM pages GROUP BY ALL
