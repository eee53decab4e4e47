-- Final dimension rows (DuckDB dialect).  A change is routed by the latest rule
-- change of its table with ts_ms <= its ts (unless that is a delete); data is
-- pruned to the rule's columns; rows older than their table's last rule edit or
-- drop are gone; per cell the latest non-NULL value after the row's last delete.
WITH rc AS (
    SELECT seq, value::JSON AS j FROM dim_rule_feed
    WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), r AS (
    SELECT seq, j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN j->>'$.op' = 'd' THEN j->'$.before' ELSE j->'$.after' END AS rule,
           j->'$.before' AS bef, j->'$.after' AS aft
    FROM rc
), rv AS (
    SELECT seq, op, ts_ms, rule->>'$.source_table' AS source_table, rule->>'$.sink_table' AS sink_table,
           rule->>'$.sink_columns' AS sink_columns, rule->>'$.sink_row_key' AS sink_row_key
    FROM r WHERE ts_ms IS NOT NULL
), ev AS (
    SELECT sink_table, op, ts_ms, seq FROM rv WHERE sink_table IS NOT NULL
    UNION ALL
    SELECT bef->>'$.sink_table', 'd', ts_ms, seq FROM r
    WHERE op = 'u' AND ts_ms IS NOT NULL AND bef->>'$.sink_table' IS NOT NULL
      AND bef->>'$.sink_table' IS DISTINCT FROM aft->>'$.sink_table'
), evn AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY ts_ms DESC, seq DESC) AS rn FROM ev
), life AS (
    SELECT sink_table, bool_or(rn = 1 AND op <> 'd') AS active,
           max(CASE WHEN op IN ('u', 'd') THEN ts_ms END) AS reset_ts
    FROM evn GROUP BY sink_table
), msgs AS (
    -- Decimal numbers are quoted, so that 20.00 is not read as 20.0.
    SELECT min(seq) AS seq, regexp_replace(value, '("(?:[^"\\]|\\.)*"\s*:\s*)(-?[0-9]+[.eE][0-9.eE+-]*)', '\1"\2"', 'g') AS value
    FROM topic_db WHERE value IS NOT NULL GROUP BY topic_db.value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), c AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           j->'$.data' AS d
    FROM ch
    WHERE j->>'$.database' = 'shopdb' AND json_type(j->'$.data') = 'OBJECT'
      AND len(json_keys(j->'$.data')) > 0
      AND (j->>'$.type' IS NULL OR j->>'$.type' NOT IN ('bootstrap-start', 'bootstrap-complete'))
), m AS (
    SELECT c.*, rv.op, rv.sink_table, rv.sink_columns, rv.sink_row_key,
           row_number() OVER (PARTITION BY c.seq ORDER BY rv.ts_ms DESC, rv.seq DESC) AS rn
    FROM c JOIN rv ON rv.source_table = c.tbl AND rv.ts_ms <= c.ts
), routed AS (
    SELECT m.seq, m.ts, m.typ, m.sink_table, m.d, m.sink_columns,
           CASE WHEN list_contains(string_split(m.sink_columns, ','), m.sink_row_key)
                THEN json_extract_string(m.d, '$."' || m.sink_row_key || '"') END AS row_key
    FROM m JOIN life ON life.sink_table = m.sink_table
    WHERE m.rn = 1 AND m.op <> 'd' AND life.active AND (life.reset_ts IS NULL OR m.ts >= life.reset_ts)
), kv AS (
    SELECT sink_table, row_key, ts, seq, k, json_extract_string(d, '$."' || k || '"') AS v
    FROM (SELECT *, unnest(json_keys(d)) AS k FROM routed WHERE row_key IS NOT NULL
          AND typ IS DISTINCT FROM 'delete')
    WHERE list_contains(string_split(sink_columns, ','), k)
), cells AS (
    SELECT sink_table, row_key, k, v, ts, seq,
           row_number() OVER (PARTITION BY sink_table, row_key, k ORDER BY ts DESC, seq DESC) AS rn
    FROM kv WHERE v IS NOT NULL
), dels AS (
    SELECT sink_table, row_key, ts, seq,
           row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts DESC, seq DESC) AS rn
    FROM routed WHERE typ = 'delete' AND row_key IS NOT NULL
), live AS (
    SELECT cells.* FROM cells
    LEFT JOIN dels ON dels.sink_table = cells.sink_table AND dels.row_key = cells.row_key AND dels.rn = 1
    WHERE cells.rn = 1 AND (dels.ts IS NULL OR cells.ts > dels.ts OR (cells.ts = dels.ts AND cells.seq > dels.seq))
)
SELECT sink_table, row_key, map_from_entries(list({'k': k, 'v': v})) AS cells
FROM live GROUP BY sink_table, row_key
