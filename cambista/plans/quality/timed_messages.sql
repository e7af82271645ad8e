-- uses: decoded_donations, decoded_quotes
SELECT topic, message_id, timestamp AS event_time, date_trunc('hour', received_at) AS batch_start
FROM (SELECT 'raw_donations' AS topic, * FROM decoded_donations
      UNION ALL BY NAME
      SELECT 'raw_currency' AS topic, * FROM decoded_quotes)
WHERE timestamp IS NOT NULL
