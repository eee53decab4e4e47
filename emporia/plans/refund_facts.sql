-- Refund requests (DuckDB dialect): order_refund_info inserts joined to their
-- order's move to 1005 within 5 s; refund type and reason must be dictionary codes.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), c AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           j->'$.data' AS d, j->'$.old' AS old
    FROM ch WHERE j->>'$.database' = 'shopdb'
), r AS (
    SELECT seq, ts, d->>'$.id' AS id, d->>'$.user_id' AS user_id, d->>'$.order_id' AS order_id,
           d->>'$.sku_id' AS sku_id, d->>'$.refund_type' AS refund_type, d->>'$.refund_num' AS refund_num,
           d->>'$.refund_amount' AS refund_amount, d->>'$.refund_reason_type' AS refund_reason_type,
           d->>'$.refund_reason_txt' AS refund_reason_txt, d->>'$.create_time' AS create_time
    FROM c WHERE tbl = 'order_refund_info' AND typ = 'insert'
), s AS (
    SELECT ts, d->>'$.id' AS order_id, d->>'$.province_id' AS province_id
    FROM c WHERE tbl = 'order_info' AND typ = 'update' AND old->>'$.order_status' IS NOT NULL
      AND d->>'$.order_status' = '1005'
), dic AS (SELECT dic_code, max(dic_name) AS dic_name FROM base_dic GROUP BY dic_code)
SELECT r.id, r.user_id, r.order_id, r.sku_id, s.province_id, substr(r.create_time, 1, 10) AS date_id,
       r.create_time, r.refund_type AS refund_type_code, t.dic_name AS refund_type_name,
       r.refund_reason_type AS refund_reason_type_code, rr.dic_name AS refund_reason_type_name,
       r.refund_reason_txt, r.refund_num, TRY_CAST(r.refund_amount AS DECIMAL(16,2)) AS refund_amount, r.ts
FROM r JOIN s ON s.order_id = r.order_id AND abs(s.ts - r.ts) <= 5000
JOIN dic t ON t.dic_code = r.refund_type
JOIN dic rr ON rr.dic_code = r.refund_reason_type
