-- uses: usable_archive, decoded_donations
WITH deliveries AS (
    SELECT false AS in_topic, record_id AS id, received_at, donation_id, campaign_id, amount_ars,
           donor_type, event_time
    FROM usable_archive
    UNION ALL
    SELECT true, message_id, received_at, donation_id, campaign_id, amount_ars, donor_type,
           timestamp
    FROM decoded_donations
), last_of_each_source AS (
    SELECT *, struct_pack(campaign_id, amount_ars, donor_type, event_time) AS content
    FROM deliveries
    WHERE donation_id <> '' AND event_time IS NOT NULL AND amount_ars > 0 AND isfinite(amount_ars)
    QUALIFY row_number() OVER (PARTITION BY donation_id, in_topic
                               ORDER BY received_at DESC, id DESC) = 1
)
SELECT donation_id, campaign_id, amount_ars, donor_type, event_time,
       CASE WHEN NOT in_topic THEN 'kept'
            WHEN row_number() OVER by_source = 1 THEN 'inserted'
            WHEN content IS NOT DISTINCT FROM lag(content) OVER by_source THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM last_of_each_source
WINDOW by_source AS (PARTITION BY donation_id ORDER BY in_topic)
QUALIFY lead(in_topic) OVER by_source IS NULL
