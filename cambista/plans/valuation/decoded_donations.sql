-- uses: donation_fields
SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, readable,
       donation_id, campaign_id, amount_ars, donor_type,
       CASE WHEN f.timestamp * 1e6 > -1 AND f.timestamp < 253402300800
            THEN make_timestamp(trunc(f.timestamp * 1e6)::BIGINT) END AS timestamp
FROM donation_fields f JOIN raw_donations USING (message_id)
