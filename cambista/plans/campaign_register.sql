-- The campaigns, with their times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(opens_at)) AS opens_at,
                  make_timestamp(epoch_us(closes_at)) AS closes_at)
FROM campaigns
