-- uses: converted_messages
SELECT * FROM converted_messages
