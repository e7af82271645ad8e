-- uses: valued_archive
WITH days AS (
    SELECT campaign_id, event_time::DATE AS event_date, count(*) AS n_donations,
           sum(amount_ars) AS day_ars, sum(amount_usd) AS day_usd
    FROM valued_archive
    GROUP BY ALL
)
SELECT *,
       sum(day_usd) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
           AS week_usd,
       sum(day_usd) OVER by_day AS running_usd
FROM days
WINDOW by_day AS (PARTITION BY campaign_id ORDER BY event_date)
