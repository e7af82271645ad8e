-- uses: archived_donations
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS n_donations
FROM archived_donations
GROUP BY ALL
