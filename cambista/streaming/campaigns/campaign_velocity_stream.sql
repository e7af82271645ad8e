-- uses: decoded_donations
SELECT campaign_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(back) AS window_start,
       count(*) AS n_donations, sum(amount_ars) AS total_ars, max(amount_ars) AS max_ars
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM decoded_donations)
WHERE timestamp IS NOT NULL AND amount_ars > 0 AND isfinite(amount_ars)
GROUP BY ALL
