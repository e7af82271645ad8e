-- uses: decoded_donations
SELECT * EXCLUDE (received_at, readable) FROM decoded_donations
