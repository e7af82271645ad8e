-- uses: archived_rates, valued_archive
WITH medians AS (
    SELECT q.quote_time, median(n.blue) AS median_blue
    FROM archived_rates q
    JOIN archived_rates n
      ON n.quote_time < q.quote_time AND n.quote_time >= q.quote_time - INTERVAL 1 HOUR
    GROUP BY q.quote_time
    HAVING count(*) >= 3
)
SELECT record_id, campaign_id, quote_time, blue, median_blue, amount_usd,
       amount_ars / median_blue AS plausible_usd
FROM valued_archive JOIN medians USING (quote_time)
WHERE blue / median_blue NOT BETWEEN 0.95 AND 1.05
