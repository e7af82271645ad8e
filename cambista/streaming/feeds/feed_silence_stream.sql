-- uses: market_deliveries
WITH signs AS (
    SELECT DISTINCT provider, received_at AS last_heard
    FROM market_deliveries
    WHERE provider IS NOT NULL AND blue > 0 AND isfinite(blue)
)
SELECT *, lead(last_heard) OVER (PARTITION BY provider ORDER BY last_heard) AS resumed_at
FROM signs
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM market_deliveries))
        > last_heard + INTERVAL 600 SECOND
