-- uses: usable_archive, market_series
WITH offers AS (
    SELECT record_id, amount_ars, quote_id, provider, blue, q.event_time
    FROM usable_archive d
    JOIN market_series q ON d.event_time BETWEEN q.event_time AND q.event_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY record_id, provider ORDER BY q.event_time DESC) = 1
)
SELECT record_id, count(*) OVER (PARTITION BY record_id) AS n_offers, quote_id, provider,
       blue AS best_blue, amount_ars / blue AS best_usd
FROM offers
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY blue, event_time DESC, quote_id DESC) = 1
