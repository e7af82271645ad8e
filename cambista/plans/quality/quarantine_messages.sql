-- uses: decoded_donations, decoded_quotes
WITH messages AS (
    SELECT 'raw_donations' AS topic, message_id, readable, timestamp, amount_ars AS number
    FROM decoded_donations
    UNION ALL
    SELECT 'raw_currency', message_id, readable, timestamp, blue FROM decoded_quotes
)
SELECT topic, message_id,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN timestamp IS NULL THEN 'no_time'
            WHEN number IS NULL THEN 'no_number'
            WHEN NOT isfinite(number) THEN 'not_finite'
            WHEN number <= 0 THEN 'not_positive' END AS reason
FROM messages
WHERE reason IS NOT NULL
