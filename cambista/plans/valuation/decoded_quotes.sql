-- uses: quote_fields
SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, readable,
       CASE WHEN f.timestamp * 1e6 > -1 AND f.timestamp < 253402300800
            THEN make_timestamp(trunc(f.timestamp * 1e6)::BIGINT) END AS timestamp,
       provider, blue, mep
FROM quote_fields f JOIN raw_currency USING (message_id)
