-- uses: raw_messages
SELECT topic, message_id, topic_partition, topic_offset, received_at FROM raw_messages
