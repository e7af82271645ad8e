-- uses: valued_archive
SELECT campaign_id, date_trunc('hour', event_time) AS hour_start, count(*) AS n_donations,
       sum(amount_usd) AS total_usd,
       sum(if(donor_type = 'individual', amount_usd, 0)) AS individual_usd,
       sum(if(donor_type = 'corporate', amount_usd, 0)) AS corporate_usd,
       sum(if(donor_type = 'anonymous', amount_usd, 0)) AS anonymous_usd,
       sum(if(donor_type IN ('individual', 'corporate', 'anonymous'), 0, amount_usd)) AS other_usd
FROM valued_archive
GROUP BY ALL
