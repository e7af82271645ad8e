-- uses: valued_archive
WITH marked AS (
    SELECT *, coalesce(donation_id, '') = ''
              OR row_number() OVER (PARTITION BY donation_id ORDER BY received_at, record_id) = 1
              AS is_first
    FROM valued_archive
)
SELECT campaign_id, count(*) AS n_deliveries, count(*) FILTER (is_first) AS n_donations,
       sum(amount_usd) AS delivered_usd,
       coalesce(sum(amount_usd) FILTER (is_first), 0) AS donated_usd
FROM marked
GROUP BY campaign_id
HAVING n_deliveries > n_donations
