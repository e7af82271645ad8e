-- uses: valued_archive, archived_rates
SELECT campaign_id, delay_days, count(*) AS n_settled, sum(amount_usd) AS booked_usd,
       sum(amount_ars / later.blue) AS settled_usd,
       settled_usd / nullif(booked_usd, 0) AS kept_share
FROM (SELECT *, unnest([1, 7, 30]) AS delay_days FROM valued_archive)
ASOF JOIN archived_rates later ON event_time + to_days(delay_days) <= later.quote_time
GROUP BY campaign_id, delay_days
