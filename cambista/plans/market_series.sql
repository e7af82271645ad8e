-- The last sound delivery of each provider and event time.
-- uses: market_deliveries
SELECT *
FROM market_deliveries
WHERE provider IS NOT NULL AND event_time IS NOT NULL AND blue > 0 AND isfinite(blue)
QUALIFY row_number() OVER (PARTITION BY provider, event_time ORDER BY quote_id DESC) = 1
