-- uses: archived_donations, archived_quotes
SELECT record_id, quote_id
FROM archived_donations d
JOIN archived_quotes q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
