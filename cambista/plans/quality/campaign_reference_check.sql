-- uses: archived_donations, campaign_register
SELECT d.campaign_id,
       CASE WHEN coalesce(d.campaign_id, '') = '' THEN 'missing'
            WHEN c.campaign_id IS NULL THEN 'unknown'
            WHEN event_time < opens_at THEN 'before_open'
            WHEN event_time >= closes_at THEN 'after_close' END AS problem,
       count(*) AS n_rows,
       coalesce(sum(amount_ars) FILTER (amount_ars > 0 AND isfinite(amount_ars)), 0) AS total_ars
FROM archived_donations d LEFT JOIN campaign_register c ON d.campaign_id = c.campaign_id
WHERE problem IS NOT NULL
GROUP BY ALL
