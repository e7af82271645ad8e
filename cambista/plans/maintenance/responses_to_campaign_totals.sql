-- uses: response_quotes, decoded_donations
WITH rates AS (
    SELECT make_timestamp(trunc(timestamp * 1e6)::BIGINT) AS quote_time,
           first(blue ORDER BY provider DESC NULLS LAST, blue DESC) AS blue
    FROM response_quotes
    WHERE blue > 0 AND isfinite(blue) AND timestamp * 1e6 > -1 AND timestamp < 253402300800
    GROUP BY quote_time
), valued AS (
    SELECT campaign_id, amount_ars,
           CASE WHEN timestamp <= quote_time + INTERVAL 1 HOUR THEN amount_ars / blue END AS usd
    FROM decoded_donations ASOF LEFT JOIN rates ON timestamp >= quote_time
    WHERE timestamp IS NOT NULL AND amount_ars > 0 AND isfinite(amount_ars)
)
SELECT campaign_id, count(*) AS n_donations, sum(amount_ars) AS total_ars, count(usd) AS n_valued,
       coalesce(sum(usd), 0) AS total_usd
FROM valued
GROUP BY campaign_id
