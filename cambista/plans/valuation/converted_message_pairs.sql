-- The valid same-minute pairs of the two topics, with the ids of both messages.
-- uses: decoded_donations, decoded_quotes
SELECT d.message_id, q.message_id AS quote_message_id, d.timestamp, donation_id, campaign_id,
       amount_ars, blue, amount_ars / blue AS amount_usd
FROM decoded_donations d
JOIN decoded_quotes q
  ON date_trunc('minute', d.timestamp) = date_trunc('minute', q.timestamp)
 AND q.timestamp <= d.timestamp
WHERE amount_ars > 0 AND blue > 0
