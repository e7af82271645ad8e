-- uses: usable_archive, archived_quotes
WITH rates AS (
    SELECT event_time::DATE AS day, ln(median(blue)) AS x
    FROM archived_quotes
    WHERE blue > 0 AND isfinite(blue)
    GROUP BY ALL
), sizes AS (
    SELECT event_time::DATE AS day, donor_type, avg(ln(amount_ars)) AS y
    FROM usable_archive
    WHERE donor_type IN ('individual', 'corporate', 'anonymous')
    GROUP BY ALL
)
SELECT donor_type, (sizes.day - rates.day)::INT AS lag_days, count(*) AS n_days,
       regr_slope(y, x) AS elasticity, corr(y, x) AS correlation
FROM sizes JOIN rates ON sizes.day - rates.day BETWEEN 0 AND 7
GROUP BY ALL
HAVING count(*) >= 3 AND max(x) > min(x) AND max(y) - min(y) > 1e-12
