-- Latest state per order (DuckDB dialect): order_info inserts, updates, bootstrap
-- inserts and deletes; the greatest (ts, seq) wins and a final delete removes the order.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), c AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), f AS (
    SELECT seq, j->>'$.type' AS typ, j->'$.data' AS d,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts
    FROM c WHERE j->>'$.database' = 'shopdb' AND j->>'$.table' = 'order_info'
      AND j->>'$.type' IN ('insert', 'update', 'bootstrap-insert', 'delete')
), r AS (
    SELECT *, d->>'$.id' AS id,
           row_number() OVER (PARTITION BY d->>'$.id' ORDER BY ts DESC NULLS LAST, seq DESC) AS rn FROM f
)
SELECT id, d->>'$.order_status' AS order_status, d->>'$.user_id' AS user_id, d->>'$.province_id' AS province_id,
       TRY_CAST(d->>'$.total_amount' AS DECIMAL(16,2)) AS total_amount, d->>'$.create_time' AS create_time,
       d->>'$.operate_time' AS operate_time, ts, seq
FROM r WHERE rn = 1 AND typ <> 'delete'
