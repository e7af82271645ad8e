-- uses: convert_asof_stream
SELECT campaign_id, count(*) AS n_donations, sum(amount_ars) AS total_ars,
       sum(amount_usd) AS total_usd, max(timestamp) AS last_donation_at
FROM convert_asof_stream
WHERE isfinite(amount_ars)
GROUP BY campaign_id
