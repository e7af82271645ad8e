-- uses: market_series
WITH marked AS (
    SELECT provider, event_time, blue / mep AS ratio,
           (lag(blue / mep) OVER in_time >= 1.05::DOUBLE
            AND event_time <= lag(event_time) OVER in_time + INTERVAL 1 HOUR) IS NOT TRUE AS starts
    FROM market_series
    WHERE mep > 0 AND isfinite(mep)
    WINDOW in_time AS (PARTITION BY provider ORDER BY event_time)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY provider ORDER BY event_time) AS episode
    FROM marked
    WHERE ratio >= 1.05::DOUBLE
)
SELECT provider, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_quotes,
       max(ratio) AS peak_ratio
FROM numbered
GROUP BY provider, episode
