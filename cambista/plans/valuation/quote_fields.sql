-- A quoted number doesn't cast, unless it is NaN or infinite and has its quotes taken off.
-- uses: raw_messages
SELECT message_id,
       object IS NOT NULL AS readable,
       try_cast(regexp_replace(json_extract(object, '$.timestamp'), '^"(NaN|-?Infinity)"$', '\1')
                AS DOUBLE) AS timestamp,
       json_extract_string(object, '$.provider') AS provider,
       try_cast(regexp_replace(json_extract(object, '$.rates.blue'), '^"(NaN|-?Infinity)"$', '\1')
                AS DOUBLE) AS blue,
       try_cast(regexp_replace(json_extract(object, '$.rates.mep'), '^"(NaN|-?Infinity)"$', '\1')
                AS DOUBLE) AS mep
FROM raw_messages
WHERE topic = 'raw_currency'
