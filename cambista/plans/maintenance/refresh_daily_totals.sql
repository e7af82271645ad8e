-- uses: usable_archive
SELECT campaign_id, event_time::DATE AS event_date, count(*) AS n_donations,
       sum(amount_ars) AS total_ars, max(amount_ars) AS max_ars,
       count(DISTINCT date_trunc('week', received_at)) AS n_loads,
       max(date_trunc('week', received_at))::DATE AS last_load
FROM usable_archive
WHERE event_time IS NOT NULL
GROUP BY ALL
