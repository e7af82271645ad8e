-- uses: valued_archive
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY amount_usd DESC, record_id)::INT
           AS place,
       record_id, donor_type, amount_usd,
       amount_usd / nullif(sum(amount_usd) OVER (PARTITION BY campaign_id), 0) AS campaign_share
FROM valued_archive
QUALIFY place <= 3
