-- uses: market_deliveries
WITH accepted AS (
    SELECT * FROM market_deliveries
    WHERE provider IS NOT NULL AND event_time IS NOT NULL AND blue > 0 AND isfinite(blue)
    QUALIFY (event_time <= max(event_time) OVER (
        PARTITION BY provider ORDER BY received_at, quote_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT quote_id, provider, event_time, blue,
       lag(blue) OVER (PARTITION BY provider ORDER BY event_time) AS previous_blue,
       blue / previous_blue AS ratio
FROM accepted
QUALIFY ratio >= 1.02::DOUBLE OR ratio <= 0.98::DOUBLE
