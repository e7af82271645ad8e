-- The market's quotes with flat rates and plain UTC timestamps.
SELECT quote_id, provider, rates.blue AS blue, rates.mep AS mep,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM market_quotes
