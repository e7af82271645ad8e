-- uses: market_series
SELECT provider, date_trunc('hour', event_time) AS hour_start,
       arg_min(blue, event_time) AS open_blue, max(blue) AS high_blue, min(blue) AS low_blue,
       arg_max(blue, event_time) AS close_blue, count(*) AS n_quotes
FROM market_series
GROUP BY ALL
