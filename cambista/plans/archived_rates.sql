-- The one usable rate that counts at each quoted instant.
-- uses: archived_quotes
SELECT event_time AS quote_time, blue
FROM archived_quotes
WHERE event_time IS NOT NULL AND blue > 0 AND isfinite(blue)
QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY provider DESC NULLS LAST, blue DESC) = 1
