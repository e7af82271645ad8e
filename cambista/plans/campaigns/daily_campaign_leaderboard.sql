-- uses: valued_archive
WITH days AS (
    SELECT event_time::DATE AS event_date, campaign_id, sum(amount_usd) AS day_usd
    FROM valued_archive
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, day_usd / nullif(sum(day_usd) OVER (PARTITION BY event_date), 0) AS day_share,
           row_number() OVER (PARTITION BY event_date ORDER BY round(day_usd, 6) DESC, campaign_id)
               ::INT AS place
    FROM days
)
SELECT today.event_date, today.place, today.campaign_id, today.day_usd, today.day_share,
       yesterday.place AS previous_place
FROM placed today
LEFT JOIN placed yesterday
       ON yesterday.campaign_id = today.campaign_id AND yesterday.event_date = today.event_date - 1
WHERE today.place <= 10
