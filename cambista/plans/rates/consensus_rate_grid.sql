-- uses: market_series
WITH in_reach AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, event_time),
                                     event_time + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS grid_time
    FROM market_series
), votes AS (
    SELECT grid_time, provider, arg_max(blue, event_time) AS blue
    FROM in_reach
    WHERE grid_time >= event_time
    GROUP BY ALL
)
SELECT grid_time, count(*) AS n_providers, median(blue) AS median_blue, min(blue) AS low_blue,
       max(blue) AS high_blue
FROM votes
GROUP BY grid_time
