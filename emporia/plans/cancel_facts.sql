-- Lines of orders cancelled while unpaid (DuckDB dialect): order lines as in
-- order_line_facts.sql joined to 1001 -> 1003 updates of their order within 1,805 s.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), ch AS (
    SELECT seq, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), c AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           j->'$.data' AS d
    FROM ch WHERE j->>'$.database' = 'shopdb'
), lines AS (
    SELECT seq, ts, d->>'$.id' AS id, d->>'$.order_id' AS order_id, d->>'$.sku_id' AS sku_id,
           d->>'$.sku_name' AS sku_name, d->>'$.order_price' AS order_price, d->>'$.sku_num' AS sku_num,
           d->>'$.create_time' AS create_time, d->>'$.split_total_amount' AS split_total_amount,
           d->>'$.split_activity_amount' AS split_activity_amount,
           d->>'$.split_coupon_amount' AS split_coupon_amount
    FROM c WHERE tbl = 'order_detail' AND typ = 'insert'
), hdr AS (
    SELECT seq, ts, d->>'$.id' AS id, d->>'$.user_id' AS user_id, d->>'$.province_id' AS province_id
    FROM c WHERE tbl = 'order_info' AND typ = 'insert'
), act AS (
    SELECT seq, ts, d->>'$.order_detail_id' AS line_id, d->>'$.activity_id' AS activity_id,
           d->>'$.activity_rule_id' AS activity_rule_id
    FROM c WHERE tbl = 'order_detail_activity' AND typ = 'insert'
), cpn AS (
    SELECT seq, ts, d->>'$.order_detail_id' AS line_id, d->>'$.coupon_id' AS coupon_id
    FROM c WHERE tbl = 'order_detail_coupon' AND typ = 'insert'
), lh AS (
    SELECT l.*, h.user_id, h.province_id,
           row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, h.seq DESC) AS rn
    FROM lines l JOIN hdr h ON h.id = l.order_id AND h.ts BETWEEN l.ts - 5000 AND l.ts + 5000
), base AS (
    SELECT * EXCLUDE (rn) FROM lh WHERE rn = 1
), pa AS (
    SELECT b.id, a.activity_id, a.activity_rule_id,
           row_number() OVER (PARTITION BY b.id ORDER BY a.seq DESC) AS rn
    FROM base b JOIN act a ON a.line_id = b.id AND a.ts BETWEEN b.ts - 5000 AND b.ts + 5000
), pc AS (
    SELECT b.id, x.coupon_id, row_number() OVER (PARTITION BY b.id ORDER BY x.seq DESC) AS rn
    FROM base b JOIN cpn x ON x.line_id = b.id AND x.ts BETWEEN b.ts - 5000 AND b.ts + 5000
), ol AS (
SELECT b.id, b.order_id, b.sku_id, b.user_id, b.province_id, pa.activity_id, pa.activity_rule_id,
       pc.coupon_id, b.sku_name, TRY_CAST(b.order_price AS DECIMAL(16,2)) AS order_price, b.sku_num,
       b.create_time, TRY_CAST(b.split_total_amount AS DECIMAL(16,2)) AS split_total_amount,
       TRY_CAST(b.split_activity_amount AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(b.split_coupon_amount AS DECIMAL(16,2)) AS split_coupon_amount, b.ts
FROM base b
LEFT JOIN pa ON pa.id IS NOT DISTINCT FROM b.id AND pa.rn = 1
LEFT JOIN pc ON pc.id IS NOT DISTINCT FROM b.id AND pc.rn = 1

), c2 AS (
    SELECT seq, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           CASE WHEN regexp_full_match(j->>'$.ts', '-?[0-9]+') THEN TRY_CAST(j->>'$.ts' AS BIGINT) END AS ts,
           j->'$.data' AS d, j->'$.old' AS old
    FROM ch WHERE j->>'$.database' = 'shopdb'
), cx AS (
    SELECT seq, ts, d->>'$.id' AS order_id, d->>'$.operate_time' AS cancel_time
    FROM c2 WHERE tbl = 'order_info' AND typ = 'update' AND old->>'$.order_status' = '1001'
      AND d->>'$.order_status' = '1003'
)
SELECT ol.id, ol.order_id, ol.user_id, ol.sku_id, ol.sku_name, ol.province_id, ol.activity_id,
       ol.activity_rule_id, ol.coupon_id, substr(cx.cancel_time, 1, 10) AS date_id, cx.cancel_time,
       ol.sku_num, CAST(NULL AS DECIMAL(16,2)) AS split_original_amount, ol.split_activity_amount,
       ol.split_coupon_amount, ol.split_total_amount, cx.ts, cx.seq
FROM ol JOIN cx ON cx.order_id = ol.order_id AND abs(cx.ts - ol.ts) <= 1805000
