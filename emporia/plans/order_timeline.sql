-- Accumulating snapshot per order (DuckDB dialect): first ts of creation and of each
-- status milestone, and the status of the latest (ts, seq) message.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), c AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), f AS (
    SELECT seq, j->>'$.type' AS typ, j->>'$.data.id' AS id, j->>'$.data.order_status' AS st,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts
    FROM c WHERE j->>'$.database' = 'shopdb' AND j->>'$.table' = 'order_info'
)
SELECT id,
       min(ts) FILTER (WHERE typ IN ('insert', 'bootstrap-insert')) AS created_ts,
       min(ts) FILTER (WHERE typ = 'update' AND st = '1002') AS paid_ts,
       min(ts) FILTER (WHERE typ = 'update' AND st = '1003') AS cancelled_ts,
       min(ts) FILTER (WHERE typ = 'update' AND st = '1005') AS refund_requested_ts,
       min(ts) FILTER (WHERE typ = 'update' AND st = '1006') AS refund_done_ts,
       arg_max(st, (coalesce(ts, -9223372036854775808), seq)) AS final_status
FROM f GROUP BY id
