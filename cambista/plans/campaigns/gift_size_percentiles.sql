-- uses: valued_archive
SELECT campaign_id, count(*) AS n_donations, quantile_cont(amount_usd, 0.25) AS p25_usd,
       quantile_cont(amount_usd, 0.5) AS p50_usd, quantile_cont(amount_usd, 0.9) AS p90_usd,
       list_sum(list(amount_usd ORDER BY amount_usd DESC)[1:(count(*) + 9) // 10])
           / nullif(sum(amount_usd), 0) AS top_tenth_share
FROM valued_archive
GROUP BY campaign_id
