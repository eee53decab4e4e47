-- Daily change counts per table and type (DuckDB dialect), replay-free, database shopdb.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), c AS (
    SELECT value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), f AS (
    SELECT j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts
    FROM c WHERE j->>'$.database' = 'shopdb'
)
SELECT tbl AS "table", typ AS type, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS event_date,
       count(*) AS changes
FROM f GROUP BY ALL
