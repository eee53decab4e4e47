-- Cart-add facts straight from the raw change feed (DuckDB dialect): replayed
-- texts collapse to their first seq; inserts keep sku_num, updates keep the
-- increase when both numbers are integers and the new one is larger.
WITH msgs AS (
    SELECT min(seq) AS seq, value FROM topic_db WHERE value IS NOT NULL GROUP BY value
), c AS (
    SELECT seq, value::JSON AS j FROM msgs
    WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), f AS (
    SELECT seq, j->>'$.database' AS db, j->>'$.table' AS tbl, j->>'$.type' AS typ,
           TRY_CAST(j->>'$.ts' AS BIGINT) AS ts,
           j->>'$.data.id' AS id, j->>'$.data.user_id' AS user_id, j->>'$.data.sku_id' AS sku_id,
           CASE WHEN regexp_full_match(j->>'$.data.sku_num', '-?[0-9]+') THEN TRY_CAST(j->>'$.data.sku_num' AS BIGINT) END AS new_num,
           j->>'$.old.sku_num' AS old_text,
           CASE WHEN regexp_full_match(j->>'$.old.sku_num', '-?[0-9]+') THEN TRY_CAST(j->>'$.old.sku_num' AS BIGINT) END AS old_num
    FROM c
)
SELECT seq, id, user_id, sku_id,
       CAST(CASE WHEN typ = 'insert' THEN new_num ELSE new_num - old_num END AS INTEGER) AS sku_num, ts
FROM f
WHERE db = 'shopdb' AND tbl = 'cart_info'
  AND ((typ = 'insert' AND new_num IS NOT NULL)
       OR (typ = 'update' AND old_text IS NOT NULL AND new_num > old_num))
