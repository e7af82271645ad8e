-- uses: timed_messages
-- Watermarks are whole milliseconds, of clocks that run a microsecond ahead.
WITH marks AS (
    SELECT (epoch_us(max(event_time)) + 1) // 1000
           - CASE topic WHEN 'raw_donations' THEN 300000 ELSE 600000 END AS mark
    FROM timed_messages
    GROUP BY topic
)
SELECT topic, date_trunc('minute', event_time) AS minute_start, count(*) AS n_messages
FROM timed_messages
WHERE epoch_ms(minute_start) + 60000 < (SELECT min(mark) FROM marks HAVING count(*) = 2)
GROUP BY ALL
