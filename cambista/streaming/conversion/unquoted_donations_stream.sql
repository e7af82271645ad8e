-- uses: decoded_donations, convert_asof_stream
SELECT message_id, timestamp, donation_id, campaign_id, amount_ars
FROM decoded_donations ANTI JOIN convert_asof_stream USING (message_id)
WHERE timestamp IS NOT NULL AND amount_ars > 0 AND isfinite(amount_ars)
