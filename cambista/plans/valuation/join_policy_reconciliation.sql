-- uses: usable_archive, archived_quotes, valued_archive
WITH in_hour AS (
    SELECT record_id, amount_ars / blue AS amount_usd,
           date_trunc('minute', q.event_time) = date_trunc('minute', d.event_time) AS in_minute
    FROM usable_archive d
    JOIN archived_quotes q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
    WHERE blue > 0 AND isfinite(blue)
), pairs AS (
    SELECT 'interval' AS policy, record_id, amount_usd FROM in_hour
    UNION ALL SELECT 'same_minute', record_id, amount_usd FROM in_hour WHERE in_minute
    UNION ALL SELECT 'asof', record_id, amount_usd FROM valued_archive
), per_donation AS (
    SELECT record_id, policy, event_date, count(amount_usd) AS n, sum(amount_usd) AS usd
    FROM (SELECT record_id, event_time::DATE AS event_date,
                 unnest(['same_minute', 'interval', 'asof']) AS policy
          FROM usable_archive WHERE event_time IS NOT NULL)
    LEFT JOIN pairs USING (record_id, policy)
    GROUP BY ALL
)
SELECT event_date, policy, count(*) AS n_donations, count(*) FILTER (n > 0) AS n_matched,
       count(*) FILTER (n > 1) AS n_multiple, sum(n)::BIGINT AS n_pairs,
       coalesce(sum(usd), 0) AS total_usd
FROM per_donation
GROUP BY ALL
