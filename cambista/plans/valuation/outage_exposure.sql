-- uses: usable_archive, archived_rates
WITH outages AS (
    SELECT quote_time AS gap_start, lead(quote_time) OVER (ORDER BY quote_time) AS gap_end
    FROM archived_rates
    QUALIFY gap_end > gap_start + INTERVAL 600 SECOND
)
SELECT gap_start, gap_end, count(record_id) AS n_donations,
       coalesce(sum(amount_ars), 0) AS total_ars,
       count(*) FILTER (event_time > gap_start + INTERVAL 1 HOUR) AS n_unquoted,
       coalesce(sum(amount_ars) FILTER (event_time > gap_start + INTERVAL 1 HOUR), 0)
           AS unquoted_ars
FROM outages LEFT JOIN usable_archive ON event_time > gap_start AND event_time < gap_end
GROUP BY gap_start, gap_end
