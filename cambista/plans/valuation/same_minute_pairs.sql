-- uses: archived_donations, archived_quotes
SELECT record_id, donation_id, campaign_id, amount_ars, donor_type, d.event_time AS timestamp,
       q.event_time AS quote_time, provider, blue, quote_id
FROM archived_donations d
JOIN archived_quotes q
  ON date_trunc('minute', d.event_time) = date_trunc('minute', q.event_time)
 AND q.event_time <= d.event_time
