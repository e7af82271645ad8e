-- uses: timed_messages, batch_watermarks
SELECT topic, message_id, event_time, watermark_time,
       epoch_us(watermark_time) - epoch_us(event_time) AS micros_behind
FROM timed_messages JOIN batch_watermarks USING (batch_start)
WHERE event_time < watermark_time
