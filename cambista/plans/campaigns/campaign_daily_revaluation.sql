-- uses: valued_archive, archived_rates
WITH closes AS (
    SELECT quote_time::DATE AS rate_date, arg_max(blue, quote_time) AS closing_blue
    FROM archived_rates
    GROUP BY ALL
)
SELECT campaign_id, rate_date, closing_blue, sum(amount_ars) AS held_ars,
       sum(amount_usd) AS booked_usd, held_ars / closing_blue AS current_usd,
       current_usd / nullif(booked_usd, 0) AS kept_share
FROM valued_archive JOIN closes ON event_time::DATE <= rate_date
GROUP BY campaign_id, rate_date, closing_blue
