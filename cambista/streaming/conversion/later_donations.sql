-- uses: decoded_donations
SELECT donation_id, campaign_id, amount_ars, donor_type, timestamp
FROM decoded_donations
WHERE epoch_us(received_at) > (SELECT (min(epoch_us(received_at)) + max(epoch_us(received_at))) // 2
                               FROM raw_donations)
