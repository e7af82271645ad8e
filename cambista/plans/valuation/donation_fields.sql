-- A quoted number doesn't cast, unless it is NaN or infinite and has its quotes taken off.
-- uses: raw_messages
SELECT message_id,
       object IS NOT NULL AS readable,
       json_extract_string(object, '$.donation_id') AS donation_id,
       json_extract_string(object, '$.campaign_id') AS campaign_id,
       try_cast(regexp_replace(json_extract(object, '$.amount_ars'), '^"(NaN|-?Infinity)"$', '\1')
                AS DOUBLE) AS amount_ars,
       json_extract_string(object, '$.donor_type') AS donor_type,
       try_cast(regexp_replace(json_extract(object, '$.timestamp'), '^"(NaN|-?Infinity)"$', '\1')
                AS DOUBLE) AS timestamp
FROM raw_messages
WHERE topic = 'raw_donations'
