-- uses: response_quotes
SELECT CASE WHEN q.timestamp * 1e6 > -1 AND q.timestamp < 253402300800
            THEN make_timestamp(trunc(q.timestamp * 1e6)::BIGINT) END AS timestamp,
       provider, blue, mep
FROM response_quotes q
