-- Order creation text as epoch ms at UTC+8 and its local midnight (DuckDB dialect).
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), c AS (
    SELECT value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), o AS (
    SELECT j->>'$.data.id' AS id, j->>'$.data.create_time' AS create_time,
           try_strptime(j->>'$.data.create_time', '%Y-%m-%d %H:%M:%S') AS t
    FROM c WHERE j->>'$.database' = 'shopdb' AND j->>'$.table' = 'order_info' AND j->>'$.type' = 'insert'
)
SELECT id, create_time, epoch_ms(t) - 28800000 AS create_ms,
       CASE WHEN t IS NOT NULL THEN epoch_ms(date_trunc('day', t)) - 28800000 END AS create_date_ms
FROM o
