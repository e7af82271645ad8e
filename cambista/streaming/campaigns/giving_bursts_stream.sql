-- uses: usable_archive
WITH marked AS (
    SELECT *, (event_time <= lag(event_time) OVER (PARTITION BY campaign_id ORDER BY event_time)
                             + INTERVAL 10 MINUTE) IS NOT TRUE AS starts
    FROM usable_archive
    WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY campaign_id ORDER BY event_time) AS burst
    FROM marked
)
SELECT campaign_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_donations, sum(amount_ars) AS total_ars
FROM numbered
GROUP BY campaign_id, burst
HAVING count(*) >= 5
