-- uses: raw_messages
WITH fields AS (
    SELECT topic, message_id, received_at, f.key AS field_name, f.type, f.id
    FROM raw_messages, json_each(object) f
    UNION ALL
    SELECT topic, message_id, received_at, 'rates.' || f.key, f.type, f.id
    FROM raw_messages, json_each(object, '$.rates') f
    WHERE json_type(object, '$.rates') = 'OBJECT'
), typed AS (
    SELECT topic, field_name, received_at,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type
    FROM fields
    QUALIFY row_number() OVER (PARTITION BY topic, message_id, field_name ORDER BY id DESC) = 1
)
SELECT topic, field_name, json_type, count(*) AS n_messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE topic || ' ' || json_type
           WHEN 'raw_donations string'
               THEN field_name IN ('donation_id', 'campaign_id', 'donor_type')
           WHEN 'raw_donations number' THEN field_name IN ('amount_ars', 'timestamp')
           WHEN 'raw_currency string' THEN field_name = 'provider'
           WHEN 'raw_currency object' THEN field_name = 'rates'
           WHEN 'raw_currency number' THEN field_name IN ('timestamp', 'rates.blue', 'rates.mep')
           ELSE false
       END AS declared
FROM typed
GROUP BY topic, field_name, json_type
