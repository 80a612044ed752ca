-- How late first and repeated deliveries arrive, and how far they lag behind the newest event.
WITH timed AS (
    SELECT DISTINCT 'responses' AS source, delivery_id, response_id AS record_id, arrived_at,
        fetched_at AS happened_at
    FROM response_deliveries JOIN responses USING (response_id)
    UNION ALL
    SELECT DISTINCT 'fetch_calls', delivery_id, call_id, arrived_at, sent_at
    FROM call_deliveries JOIN fetch_calls USING (call_id)
), measured AS (
    SELECT source, happened_at::DATE AS day, epoch_us(arrived_at) - epoch_us(happened_at) AS delay,
        if(row_number() OVER (PARTITION BY source, record_id ORDER BY arrived_at, delivery_id) = 1,
            'first', 'repeat') AS kind,
        epoch_us(max(happened_at) OVER (PARTITION BY source ORDER BY arrived_at, delivery_id))
            - epoch_us(happened_at) AS lag
    FROM timed WHERE arrived_at IS NOT NULL AND happened_at IS NOT NULL
)
SELECT source, kind, day, count(*) AS deliveries,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us,
    max(delay) AS max_us, max(lag) AS max_lag_us,
    count(*) FILTER (lag > 3600000000) AS lag_over_hour,
    count(*) FILTER (lag > 86400000000) AS lag_over_day
FROM measured GROUP BY source, kind, day
