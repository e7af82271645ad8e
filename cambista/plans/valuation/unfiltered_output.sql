-- uses: same_minute_pairs
SELECT timestamp, donation_id, campaign_id, amount_ars, blue,
       amount_ars / nullif(blue, 0) AS amount_usd
FROM same_minute_pairs
