-- uses: valued_archive
WITH windows AS (
    SELECT campaign_id, event_time AS window_end, count(*) OVER last_day AS n_donations,
           sum(amount_usd) OVER last_day AS window_usd,
           window_usd / nullif(sum(amount_usd) OVER (PARTITION BY campaign_id), 0) AS campaign_share
    FROM valued_archive
    WINDOW last_day AS (PARTITION BY campaign_id ORDER BY epoch_us(event_time)
                        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY n_donations DESC, window_end) = 1
