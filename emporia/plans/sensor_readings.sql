-- Valid sensor readings (DuckDB dialect): at least three comma-separated fields,
-- the second a signed 64-bit and the third a signed 32-bit integer.
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM sensor_feed)
SELECT seq, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc
FROM p
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
