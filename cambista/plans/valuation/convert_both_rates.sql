-- uses: usable_archive, archived_quotes
WITH rated AS (
    SELECT record_id, amount_ars,
           first(blue ORDER BY q.event_time DESC, provider DESC NULLS LAST, blue DESC)
               FILTER (blue > 0 AND isfinite(blue)) AS blue,
           first(mep ORDER BY q.event_time DESC, provider DESC NULLS LAST, mep DESC)
               FILTER (mep > 0 AND isfinite(mep)) AS mep
    FROM usable_archive d
    LEFT JOIN archived_quotes q
           ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
    GROUP BY record_id, amount_ars
)
SELECT *, amount_ars / blue AS usd_blue, amount_ars / mep AS usd_mep FROM rated
