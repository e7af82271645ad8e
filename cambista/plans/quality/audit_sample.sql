-- uses: usable_archive
WITH laid_out AS (
    SELECT *, ceil(amount_ars)::HUGEINT AS pesos,
           sum(ceil(amount_ars)::HUGEINT) OVER (ORDER BY received_at, record_id) AS through
    FROM usable_archive
), points AS (
    SELECT (2 * k + 1) * (SELECT sum(pesos) FROM laid_out) // 1000 AS point FROM range(500) t(k)
)
SELECT record_id, campaign_id, amount_ars, count(*)::INT AS n_hits
FROM laid_out JOIN points ON point >= through - pesos AND point < through
GROUP BY ALL
