-- Rule-routed facts (DuckDB dialect): a change of any database is routed when the
-- latest fact-rule change for its (table, type) with ts_ms <= its ts is not a
-- delete and its data is a non-empty object; data keeps the rule's columns.
WITH rc AS (
    SELECT seq, value::JSON AS j FROM fact_rule_feed WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), rv AS (
    SELECT seq, j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS rule
    FROM rc
), r AS (
    SELECT seq, op, ts_ms, rule->>'$.source_table' AS st, rule->>'$.source_type' AS sty,
           rule->>'$.sink_table' AS sink_table, rule->>'$.sink_columns' AS cols
    FROM rv WHERE ts_ms IS NOT NULL
), msgs AS (
    -- Decimal numbers are quoted, so that 20.00 is not read as 20.0.
    SELECT min(seq) AS seq, regexp_replace(value, '("(?:[^"\\]|\\.)*"\s*:\s*)(-?[0-9]+[.eE][0-9.eE+-]*)', '\1"\2"', 'g') AS value
    FROM topic_db WHERE value IS NOT NULL GROUP BY topic_db.value
), c AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), ch AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ, j->'$.data' AS d,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts
    FROM c
), m AS (
    SELECT ch.*, r.op, r.sink_table, r.cols,
           row_number() OVER (PARTITION BY ch.seq ORDER BY r.ts_ms DESC, r.seq DESC) AS rn
    FROM ch JOIN r ON r.st = ch.tbl AND r.sty = ch.typ AND r.ts_ms <= ch.ts
), routed AS (
    SELECT * FROM m WHERE rn = 1 AND op <> 'd' AND json_type(d) = 'OBJECT' AND len(json_keys(d)) > 0
), kv AS (
    SELECT seq, sink_table, k, json_extract_string(d, '$."' || k || '"') AS v
    FROM (SELECT *, unnest(json_keys(d)) AS k FROM routed)
    WHERE list_contains(string_split(cols, ','), k)
)
SELECT r.seq, r.sink_table, coalesce(map_from_entries(list({'k': kv.k, 'v': kv.v}) FILTER (WHERE kv.k IS NOT NULL)), MAP {}) AS data
FROM routed r LEFT JOIN kv ON kv.seq = r.seq
GROUP BY r.seq, r.sink_table
