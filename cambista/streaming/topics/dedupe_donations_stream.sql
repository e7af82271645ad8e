-- uses: archived_donations
SELECT * FROM archived_donations
QUALIFY coalesce(donation_id, '') = ''
     OR row_number() OVER (PARTITION BY donation_id ORDER BY received_at, record_id) = 1
