-- uses: decoded_donations, decoded_quotes
SELECT d.message_id, d.timestamp, q.message_id AS quote_message_id, q.timestamp AS quote_time
FROM decoded_donations d
JOIN decoded_quotes q
  ON date_trunc('minute', d.timestamp) = date_trunc('minute', q.timestamp)
 AND q.timestamp <= d.timestamp
