-- uses: archived_donations
WITH firsts AS (
    SELECT * FROM archived_donations
    WHERE donation_id <> ''
    QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY received_at, record_id) = 1
)
SELECT record_id, lag(record_id) OVER gift AS previous_record_id, campaign_id, amount_ars,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER gift) AS gap_micros
FROM firsts
WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL AND amount_ars > 0 AND isfinite(amount_ars)
WINDOW gift AS (PARTITION BY campaign_id, donor_type, amount_ars ORDER BY event_time, record_id)
QUALIFY gap_micros <= 60000000
