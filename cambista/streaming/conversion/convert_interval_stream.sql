-- uses: decoded_donations, decoded_quotes
SELECT d.message_id, q.message_id AS quote_message_id, d.timestamp, donation_id, campaign_id,
       amount_ars, blue, amount_ars / blue AS amount_usd
FROM decoded_donations d
JOIN decoded_quotes q ON d.timestamp BETWEEN q.timestamp AND q.timestamp + INTERVAL 1 HOUR
WHERE amount_ars > 0 AND blue > 0
