-- Refunds paid out (DuckDB dialect): refund payments (-> 1602) meeting an
-- approval (-> 0705) of the same order and sku and the order's completion
-- (-> 1006); the payment type must be a dictionary code.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), c AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           j->'$.data' AS d, j->'$.old' AS old
    FROM ch WHERE j->>'$.database' = 'shopdb'
), p AS (
    SELECT ts, d->>'$.id' AS id, d->>'$.order_id' AS order_id, d->>'$.sku_id' AS sku_id,
           d->>'$.payment_type' AS payment_type, d->>'$.callback_time' AS callback_time,
           d->>'$.total_amount' AS total_amount
    FROM c WHERE tbl = 'refund_payment' AND typ = 'update' AND old->>'$.refund_status' IS NOT NULL
      AND d->>'$.refund_status' = '1602'
), a AS (
    SELECT d->>'$.order_id' AS order_id, d->>'$.sku_id' AS sku_id, d->>'$.refund_num' AS refund_num
    FROM c WHERE tbl = 'order_refund_info' AND typ = 'update' AND old->>'$.refund_status' IS NOT NULL
      AND d->>'$.refund_status' = '0705'
), o AS (
    SELECT d->>'$.id' AS order_id, d->>'$.user_id' AS user_id, d->>'$.province_id' AS province_id
    FROM c WHERE tbl = 'order_info' AND typ = 'update' AND old->>'$.order_status' IS NOT NULL
      AND d->>'$.order_status' = '1006'
), dic AS (SELECT dic_code, max(dic_name) AS dic_name FROM base_dic GROUP BY dic_code)
SELECT p.id, o.user_id, p.order_id, p.sku_id, o.province_id, p.payment_type AS payment_type_code,
       dic.dic_name AS payment_type_name, substr(p.callback_time, 1, 10) AS date_id, p.callback_time,
       a.refund_num, TRY_CAST(p.total_amount AS DECIMAL(16,2)) AS refund_amount, p.ts
FROM p JOIN a ON a.order_id = p.order_id AND a.sku_id = p.sku_id
JOIN o ON o.order_id = p.order_id
JOIN dic ON dic.dic_code = p.payment_type
