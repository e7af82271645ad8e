-- uses: market_series
WITH RECURSIVE days AS (
    SELECT provider, event_time::DATE AS day, median(blue) AS y,
           row_number() OVER (PARTITION BY provider ORDER BY event_time::DATE) AS n
    FROM market_series
    GROUP BY provider, event_time::DATE
), fits AS (
    SELECT provider, day, n, alpha, beta, y AS level, 0::DOUBLE AS trend, 0::DOUBLE AS errors
    FROM days, unnest([0.2, 0.5, 0.8]::DOUBLE[]) a(alpha), unnest([0.1, 0.3]::DOUBLE[]) b(beta)
    WHERE n = 1
    UNION ALL
    SELECT d.provider, d.day, d.n, alpha, beta,
           level + trend + alpha * (y - (level + trend)),
           trend + alpha * beta * (y - (level + trend)),
           errors + (y - (level + trend)) * (y - (level + trend))
    FROM fits f JOIN days d ON d.provider = f.provider AND d.n = f.n + 1
), best AS (
    SELECT * FROM fits
    WHERE n >= 3
    QUALIFY row_number() OVER (PARTITION BY provider ORDER BY n DESC, errors, alpha, beta) = 1
)
SELECT provider, ahead::INT AS days_ahead, day + ahead::INT AS forecast_date, alpha, beta,
       level + ahead * trend AS forecast_blue
FROM best, range(1, 8) t(ahead)
