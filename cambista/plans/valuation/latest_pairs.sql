-- uses: archived_donations, archived_quotes
SELECT record_id, donation_id, campaign_id, amount_ars, donor_type, d.event_time AS timestamp,
       q.event_time AS quote_time, provider, blue, quote_id
FROM archived_donations d
JOIN archived_quotes q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY q.event_time DESC, provider DESC NULLS LAST, blue DESC NULLS LAST, quote_id DESC
) = 1
