-- Lateness per feed and event day (DuckDB dialect): delay = broker time - ts for
-- JSON-object messages with an integer ts, replays included.
WITH m AS (
    SELECT 'topic_db' AS feed, kafka_ts, value, 15000 AS bound FROM topic_db
    UNION ALL
    SELECT 'topic_log', kafka_ts, value, 3000 FROM topic_log
), o AS (
    SELECT feed, kafka_ts, bound, value::JSON->>'$.ts' AS t FROM m
    WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), d AS (
    SELECT feed, bound, TRY_CAST(t AS BIGINT) AS ts, epoch_ms(kafka_ts) - TRY_CAST(t AS BIGINT) AS delay
    FROM o WHERE regexp_full_match(t, '-?[0-9]+')
)
SELECT feed, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS event_date, count(*) AS messages,
       count(*) FILTER (WHERE delay > bound) AS late_messages, max(delay) AS max_delay_ms
FROM d GROUP BY ALL
