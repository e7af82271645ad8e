-- uses: raw_messages
SELECT topic, received_at::DATE AS received_date, topic_partition, count(*) AS n_messages,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       count(*) FILTER (message_value IS NULL) AS n_null,
       coalesce(sum(octet_length(message_value)), 0)::BIGINT AS value_bytes
FROM raw_messages
GROUP BY ALL
