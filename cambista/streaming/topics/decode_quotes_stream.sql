-- uses: decoded_quotes
SELECT timestamp, provider, blue, mep FROM decoded_quotes
