-- uses: market_deliveries
WITH quotes AS (
    SELECT *, blue > 0 AND isfinite(blue) AS has_blue, mep > 0 AND isfinite(mep) AS has_mep
    FROM market_deliveries
    WHERE provider IS NOT NULL AND event_time IS NOT NULL
)
SELECT provider,
       last(blue ORDER BY event_time, quote_id) FILTER (has_blue) AS blue,
       max(event_time) FILTER (has_blue) AS blue_time,
       last(mep ORDER BY event_time, quote_id) FILTER (has_mep) AS mep,
       max(event_time) FILTER (has_mep) AS mep_time
FROM quotes
WHERE has_blue OR has_mep
GROUP BY provider
