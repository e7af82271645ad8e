-- uses: archived_donations, archived_quotes
SELECT record_id, quote_id, d.event_time AS timestamp, donation_id, campaign_id, amount_ars, blue,
       amount_ars / blue AS amount_usd
FROM archived_donations d
JOIN archived_quotes q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
WHERE amount_ars > 0 AND blue > 0
