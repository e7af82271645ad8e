-- uses: usable_archive, archived_quotes
WITH rated AS (
    SELECT record_id, campaign_id, amount_ars,
           first(blue ORDER BY q.event_time DESC, provider DESC NULLS LAST, blue DESC)
               FILTER (q.received_at <= d.received_at) AS booked_blue,
           first(blue ORDER BY q.event_time DESC, provider DESC NULLS LAST, blue DESC) AS final_blue
    FROM usable_archive d
    JOIN archived_quotes q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
    WHERE blue > 0 AND isfinite(blue)
    GROUP BY record_id, campaign_id, amount_ars
)
SELECT record_id, campaign_id, booked_blue, final_blue, amount_ars / booked_blue AS booked_usd,
       amount_ars / final_blue AS final_usd
FROM rated
WHERE booked_blue IS DISTINCT FROM final_blue
