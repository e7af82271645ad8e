-- uses: converted_messages
SELECT * FROM converted_messages ORDER BY ALL NULLS FIRST LIMIT 20
