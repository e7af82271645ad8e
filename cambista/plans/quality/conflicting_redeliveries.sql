-- Wrapping a value in a list makes a null count as a value.
-- uses: archived_donations
SELECT donation_id, count(*) AS n_deliveries,
       count(DISTINCT (amount_ars, campaign_id, donor_type, event_time)) AS n_versions,
       concat_ws(',', CASE WHEN count(DISTINCT [amount_ars]) > 1 THEN 'amount_ars' END,
                      CASE WHEN count(DISTINCT [campaign_id]) > 1 THEN 'campaign_id' END,
                      CASE WHEN count(DISTINCT [donor_type]) > 1 THEN 'donor_type' END,
                      CASE WHEN count(DISTINCT [event_time]) > 1 THEN 'event_time' END)
           AS differing,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM archived_donations
WHERE donation_id <> ''
GROUP BY donation_id
HAVING n_versions > 1
