-- uses: converted_messages
SELECT count(*) AS n_rows FROM converted_messages
