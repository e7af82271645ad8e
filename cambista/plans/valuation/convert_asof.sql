-- uses: archived_donations, archived_rates
SELECT record_id, event_time AS timestamp, donation_id, campaign_id, amount_ars, blue,
       amount_ars / blue AS amount_usd, quote_time
FROM archived_donations ASOF JOIN archived_rates ON event_time >= quote_time
WHERE amount_ars > 0 AND event_time <= quote_time + INTERVAL 1 HOUR
