-- uses: usable_archive, valued_archive
WITH postings AS (
    SELECT usable_archive.*, amount_usd
    FROM usable_archive
    LEFT JOIN (SELECT record_id, amount_usd FROM valued_archive) USING (record_id)
    WHERE donation_id <> '' AND event_time IS NOT NULL
    QUALIFY (campaign_id, amount_ars, event_time) IS DISTINCT FROM lag(
        (campaign_id, amount_ars, event_time)
    ) OVER (PARTITION BY donation_id ORDER BY received_at, record_id)
)
SELECT record_id, 'posting' AS entry_type, donation_id, campaign_id, event_time, amount_ars,
       amount_usd
FROM postings
UNION ALL
SELECT lead(record_id) OVER (PARTITION BY donation_id ORDER BY received_at, record_id) AS cause,
       'reversal', donation_id, campaign_id, event_time, -amount_ars, -amount_usd
FROM postings
QUALIFY cause IS NOT NULL
