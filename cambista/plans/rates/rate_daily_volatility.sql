-- uses: market_series
WITH moves AS (
    SELECT *, ln(blue) - ln(lag(blue) OVER in_day) AS log_return,
           min(blue) OVER in_day / blue AS kept
    FROM market_series
    WINDOW in_day AS (PARTITION BY provider, event_time::DATE ORDER BY event_time)
)
SELECT provider, event_time::DATE AS rate_date, count(log_return) AS n_returns,
       sqrt(sum(log_return * log_return)) AS volatility,
       arg_max(blue, event_time) / arg_min(blue, event_time) AS day_ratio,
       min(kept) AS worst_kept_share
FROM moves
GROUP BY ALL
HAVING count(*) >= 2
