-- Dimension rules in force (DuckDB dialect): per source table the latest change by
-- (ts_ms, seq) decides; a delete removes the rule.
WITH rc AS (
    SELECT seq, value::JSON AS j FROM dim_rule_feed WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), r AS (
    SELECT seq, j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS rule
    FROM rc
), n AS (
    SELECT *, row_number() OVER (PARTITION BY rule->>'$.source_table' ORDER BY ts_ms DESC NULLS LAST, seq DESC) AS rn
    FROM r
)
SELECT rule->>'$.source_table' AS source_table, rule->>'$.sink_table' AS sink_table,
       rule->>'$.sink_family' AS sink_family, rule->>'$.sink_columns' AS sink_columns,
       rule->>'$.sink_row_key' AS sink_row_key, op, ts_ms
FROM n WHERE rn = 1 AND op <> 'd'
