-- uses: valued_archive
SELECT cause, donor_type, week_start, grouping(cause, donor_type, week_start)::INT AS rolled_up,
       count(*) AS n_donations, sum(amount_usd) AS total_usd, avg(amount_usd) AS mean_usd
FROM (SELECT *, date_trunc('week', event_time)::DATE AS week_start FROM valued_archive)
LEFT JOIN campaigns USING (campaign_id)
GROUP BY CUBE (cause, donor_type, week_start)
HAVING count(*) > 0
