-- uses: decoded_donations, decoded_quotes
SELECT d.message_id, d.timestamp, donation_id, campaign_id, amount_ars, blue,
       amount_ars / blue AS amount_usd, q.timestamp AS quote_time
FROM decoded_donations d
JOIN decoded_quotes q ON d.timestamp BETWEEN q.timestamp AND q.timestamp + INTERVAL 1 HOUR
WHERE amount_ars > 0 AND blue > 0 AND isfinite(blue)
QUALIFY row_number() OVER (PARTITION BY d.message_id
                           ORDER BY q.timestamp DESC, provider DESC NULLS LAST, blue DESC) = 1
