-- uses: archived_donations, archived_quotes
WITH deliveries AS (
    SELECT 'donation_history' AS source_table, received_at, event_time, 300000000 AS tolerated
    FROM archived_donations
    UNION ALL
    SELECT 'quote_history', received_at, event_time, 600000000 FROM archived_quotes
), delays AS (
    SELECT source_table, received_at::DATE AS received_date, tolerated,
           epoch_us(received_at) - epoch_us(event_time) AS delay
    FROM deliveries
    WHERE event_time IS NOT NULL
)
SELECT source_table, received_date, count(*) AS n_rows, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (delay > tolerated) AS n_late,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_micros,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_micros,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_micros,
       max(delay) AS max_micros
FROM delays
GROUP BY source_table, received_date
