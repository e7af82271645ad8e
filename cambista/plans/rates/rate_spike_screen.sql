-- uses: market_series
SELECT quote_id, provider, event_time, blue, count(*) OVER last_hour AS n_neighbours,
       median(blue) OVER last_hour AS median_blue, blue / median_blue AS ratio
FROM market_series
WINDOW last_hour AS (PARTITION BY provider ORDER BY epoch_us(event_time)
                     RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY n_neighbours >= 3 AND (ratio > 1.05::DOUBLE OR ratio < 0.95::DOUBLE)
