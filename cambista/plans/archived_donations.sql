-- The donation archive, with its times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                  make_timestamp(epoch_us(received_at)) AS received_at)
FROM donation_history
