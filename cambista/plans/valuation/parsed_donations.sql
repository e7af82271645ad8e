-- uses: donation_fields
SELECT message_id, readable,
       CASE WHEN readable THEN
           struct_pack(donation_id, campaign_id, amount_ars, donor_type, "timestamp")
       END AS payload
FROM donation_fields
