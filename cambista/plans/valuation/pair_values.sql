-- uses: same_minute_pairs
SELECT record_id, quote_id, amount_ars / nullif(blue, 0) AS amount_usd FROM same_minute_pairs
