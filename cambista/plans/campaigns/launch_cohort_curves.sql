-- uses: valued_archive, campaign_register
WITH launches AS (
    SELECT campaign_id, opens_at, date_trunc('week', opens_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', opens_at)) AS n_campaigns
    FROM campaign_register
), days AS (
    SELECT cohort_week,
           ((epoch_us(event_time) - epoch_us(opens_at)) // 86400000000)::INT AS age_days,
           n_campaigns, count(DISTINCT campaign_id) AS n_active, sum(amount_usd) AS day_usd
    FROM valued_archive JOIN launches USING (campaign_id)
    WHERE event_time >= opens_at
    GROUP BY ALL
)
SELECT *,
       sum(day_usd) OVER (PARTITION BY cohort_week ORDER BY age_days) / n_campaigns
           AS usd_per_campaign
FROM days
