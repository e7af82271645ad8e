-- uses: market_series
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider ORDER BY event_time)
            - row_number() OVER (PARTITION BY provider, blue ORDER BY event_time) AS run
    FROM market_series
), versions AS (
    SELECT provider, blue, min(event_time) AS valid_from, max(event_time) AS last_seen,
           count(*) AS n_quotes
    FROM numbered
    GROUP BY provider, blue, run
)
SELECT provider, valid_from,
       lead(valid_from) OVER (PARTITION BY provider ORDER BY valid_from) AS valid_to,
       blue, last_seen, n_quotes
FROM versions
