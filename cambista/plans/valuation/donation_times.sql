-- uses: donation_fields
SELECT message_id, timestamp AS epoch_seconds,
       CASE WHEN timestamp * 1e6 > -1 AND timestamp < 253402300800
            THEN make_timestamp(trunc(timestamp * 1e6)::BIGINT) END AS event_time
FROM donation_fields
