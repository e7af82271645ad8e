-- uses: timed_messages
WITH clocks AS (
    SELECT b.batch_start,
           max(event_time) FILTER (topic = 'raw_donations') - INTERVAL 5 MINUTE AS by_donations,
           max(event_time) FILTER (topic = 'raw_currency') - INTERVAL 10 MINUTE AS by_quotes
    FROM (SELECT DISTINCT batch_start FROM timed_messages) b
    LEFT JOIN timed_messages m ON m.batch_start < b.batch_start
    GROUP BY b.batch_start
)
SELECT batch_start,
       CASE WHEN by_donations IS NOT NULL AND by_quotes IS NOT NULL
            THEN least(by_donations, by_quotes) END AS watermark_time
FROM clocks
