-- uses: archived_donations, usable_archive
WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(received_at)), max(received_at),
                                  INTERVAL 7 DAY))::DATE AS week
    FROM archived_donations
), rates AS (
    SELECT week, make_timestamp(epoch_us(event_time)) AS quote_time,
           first(blue ORDER BY provider DESC NULLS LAST, blue DESC) AS blue
    FROM weeks JOIN quote_history ON epoch_us(received_at) < epoch_us(week + 7)
    WHERE isfinite(blue) AND blue > 0 AND event_time IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT * FROM weeks JOIN usable_archive ON received_at < week + 7
    WHERE donation_id <> '' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY week, donation_id ORDER BY received_at DESC, record_id DESC
    ) = 1
), entries AS (
    SELECT known.week, donation_id, [campaign_id] AS campaign, amount_ars / blue AS usd
    FROM known ASOF JOIN rates ON known.week = rates.week AND event_time >= quote_time
    WHERE event_time <= quote_time + INTERVAL 1 HOUR
)
SELECT week AS week_start, campaign[1] AS campaign_id, count(usd) AS n_donations,
       coalesce(sum(was), 0) AS opening_usd,
       coalesce(sum(usd) FILTER (was IS NULL), 0) AS added_usd,
       coalesce(sum(was) FILTER (usd IS NULL), 0) AS removed_usd,
       coalesce(sum(usd - was), 0) AS restated_usd,
       coalesce(sum(usd), 0) AS closing_usd
FROM entries
FULL JOIN (SELECT week + 7 AS week, donation_id, campaign, usd AS was FROM entries)
     USING (week, donation_id, campaign)
WHERE week IN (FROM weeks)
GROUP BY ALL
