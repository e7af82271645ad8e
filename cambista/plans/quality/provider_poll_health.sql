-- uses: provider_responses
WITH polls AS (
    SELECT DISTINCT response_id, provider, fetched_at,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN object IS NULL THEN 'unreadable'
                WHEN blue > 0 AND isfinite(blue) AND mep > 0 AND isfinite(mep) THEN 'good'
                ELSE 'bad_rate' END AS outcome
    FROM provider_responses
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider ORDER BY fetched_at, response_id) AS n
    FROM polls
), runs AS (
    SELECT *, n - max(if(outcome = 'good', n, 0)) OVER (PARTITION BY provider ORDER BY n) AS bad_run
    FROM numbered
)
SELECT provider, count(*) AS n_polls,
       count(*) FILTER (outcome = 'no_answer') AS n_no_answer,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
       count(*) FILTER (outcome = 'bad_rate') AS n_bad_rate,
       count(*) FILTER (outcome = 'good') AS n_good,
       max(bad_run) AS longest_bad_run
FROM runs
GROUP BY provider
