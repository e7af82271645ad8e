-- uses: decoded_donations, decoded_quotes
SELECT d.timestamp, donation_id, campaign_id, amount_ars, mep, amount_ars / mep AS amount_usd
FROM decoded_donations d
JOIN decoded_quotes q
  ON date_trunc('minute', d.timestamp) = date_trunc('minute', q.timestamp)
 AND q.timestamp <= d.timestamp
WHERE amount_ars > 0 AND mep > 0
