-- uses: decoded_donations
SELECT donation_id, campaign_id, amount_ars, donor_type, timestamp FROM decoded_donations
