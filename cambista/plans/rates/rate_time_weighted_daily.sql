-- uses: market_series
WITH periods AS (
    SELECT provider, blue, event_time AS since, event_time::DATE + INTERVAL 1 DAY AS midnight,
           least(lead(event_time) OVER (PARTITION BY provider ORDER BY event_time),
                 event_time + INTERVAL 1 HOUR) AS until
    FROM market_series
), parts AS (
    SELECT provider, blue, since::DATE AS rate_date,
           epoch_us(least(until, midnight)) - epoch_us(since) AS micros
    FROM periods
    UNION ALL
    SELECT provider, blue, midnight::DATE, epoch_us(until) - epoch_us(midnight)
    FROM periods WHERE until > midnight
)
SELECT provider, rate_date, sum(micros) / 1e6 AS covered_seconds,
       sum(blue * micros) / sum(micros) AS average_blue
FROM parts
GROUP BY ALL
