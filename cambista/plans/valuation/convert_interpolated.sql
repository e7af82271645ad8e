-- uses: usable_archive, archived_rates
WITH rated AS (
    SELECT record_id, amount_ars, b.quote_time AS before_time, a.quote_time AS after_time,
           CASE WHEN before_time = after_time THEN b.blue
                ELSE b.blue + (a.blue - b.blue) * (epoch_us(event_time) - epoch_us(before_time))
                                                / (epoch_us(after_time) - epoch_us(before_time))
           END AS blue
    FROM usable_archive
    ASOF JOIN archived_rates b ON event_time >= b.quote_time
    ASOF JOIN archived_rates a ON event_time <= a.quote_time
)
SELECT record_id, before_time, after_time, blue, amount_ars / blue AS amount_usd FROM rated
