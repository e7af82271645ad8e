-- uses: archived_donations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY received_at, record_id) AS copy
    FROM archived_donations
)
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) FILTER (coalesce(donation_id, '') = '') AS n_no_id,
       count(*) FILTER (coalesce(campaign_id, '') = '') AS n_no_campaign,
       count(*) FILTER (event_time IS NULL) AS n_no_time,
       count(*) FILTER ((amount_ars > 0 AND isfinite(amount_ars)) IS NOT TRUE) AS n_bad_amount,
       count(*) FILTER ((donor_type IN ('individual', 'corporate', 'anonymous')) IS NOT TRUE)
           AS n_bad_donor_type,
       count(*) FILTER (donation_id <> '' AND copy > 1) AS n_repeats
FROM numbered
GROUP BY ALL
