-- uses: usable_archive, archived_rates
SELECT d.*, q.quote_time, q.blue, d.amount_ars / q.blue AS amount_usd
FROM usable_archive d ASOF JOIN archived_rates q ON d.event_time >= q.quote_time
WHERE d.event_time <= q.quote_time + INTERVAL 1 HOUR
