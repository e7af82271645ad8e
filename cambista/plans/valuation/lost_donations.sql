-- uses: archived_donations, archived_quotes
WITH tried AS (
    SELECT record_id, campaign_id, amount_ars, d.event_time, count(q.quote_id) AS n_in_hour,
           count(*) FILTER (date_trunc('minute', q.event_time) = date_trunc('minute', d.event_time))
               AS n_in_minute
    FROM archived_donations d
    LEFT JOIN (SELECT * FROM archived_quotes WHERE blue > 0) q
           ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT record_id, campaign_id, amount_ars,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN amount_ars IS NULL OR amount_ars <= 0 THEN 'bad_amount'
            WHEN n_in_hour > 0 THEN 'other_minute'
            ELSE 'no_quote' END AS reason
FROM tried
WHERE (amount_ars > 0 AND n_in_minute > 0) IS NOT TRUE
