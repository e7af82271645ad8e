-- uses: valued_archive, campaign_register
WITH summed AS (
    SELECT *, sum(amount_usd) OVER (PARTITION BY campaign_id ORDER BY event_time) AS raised_usd
    FROM valued_archive
), goals AS (
    SELECT *, CASE WHEN goal_usd > 0 AND isfinite(goal_usd) THEN goal_usd END AS target
    FROM campaign_register
)
SELECT campaign_id, goal_usd, count(record_id) AS n_donations,
       coalesce(sum(amount_ars), 0) AS total_ars, coalesce(sum(amount_usd), 0) AS total_usd,
       total_usd / target AS goal_share, min(event_time) FILTER (raised_usd >= target) AS reached_at
FROM goals LEFT JOIN summed USING (campaign_id)
GROUP BY campaign_id, goal_usd, target
