-- Without a failure, every message is relayed once.
-- uses: converted_messages
SELECT * FROM converted_messages
