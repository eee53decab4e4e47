-- Dimension table lifecycle (DuckDB dialect): events per sink table, where an edit
-- that moves a rule to another table counts as a drop of the old one.
WITH rc AS (
    SELECT seq, value::JSON AS j FROM dim_rule_feed WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), r AS (
    SELECT seq, j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS rule,
           j->'$.before' AS bef, j->'$.after' AS aft
    FROM rc
), ev AS (
    SELECT rule->>'$.sink_table' AS sink_table, op, ts_ms, seq FROM r WHERE rule->>'$.sink_table' IS NOT NULL
    UNION ALL
    SELECT bef->>'$.sink_table', 'd', ts_ms, seq FROM r
    WHERE op = 'u' AND bef->>'$.sink_table' IS NOT NULL AND bef->>'$.sink_table' IS DISTINCT FROM aft->>'$.sink_table'
), n AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY ts_ms DESC NULLS LAST, seq DESC) AS rn FROM ev
)
SELECT sink_table, bool_or(rn = 1 AND op <> 'd') AS active,
       min(ts_ms) FILTER (WHERE op IN ('r', 'c')) AS created_ts_ms,
       max(ts_ms) FILTER (WHERE op = 'u') AS last_reset_ts_ms, count(*) AS changes
FROM n GROUP BY sink_table
