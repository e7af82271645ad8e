-- uses: archived_donations, archived_quotes
SELECT record_id, d.event_time AS timestamp, q.event_time AS quote_time,
       d.event_time <= q.event_time + INTERVAL 1 HOUR AS fresh
FROM archived_donations d ASOF JOIN archived_quotes q ON d.event_time >= q.event_time
WHERE d.event_time <= q.event_time + INTERVAL 1 DAY
