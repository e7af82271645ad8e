-- uses: converted_message_pairs
SELECT * EXCLUDE (message_id, quote_message_id) FROM converted_message_pairs
