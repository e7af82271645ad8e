-- The messages of both topics. `object` is the value if that is one complete JSON object.
WITH messages AS (
    SELECT 'raw_donations' AS topic, *, try(decode(message_value)) AS text FROM raw_donations
    UNION ALL
    SELECT 'raw_currency', *, try(decode(message_value)) FROM raw_currency
)
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM messages
