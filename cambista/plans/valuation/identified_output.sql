-- uses: convert_donations_backfill
SELECT * FROM convert_donations_backfill WHERE donation_id IS NOT NULL AND campaign_id IS NOT NULL
