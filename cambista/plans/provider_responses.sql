-- The landed responses, with the two prices of each body that is a complete JSON object.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM rate_responses
)
SELECT *,
       try_cast(json_extract(object, '$.blue.ask')::VARCHAR AS DOUBLE) AS blue,
       try_cast(json_extract(object, '$.mep.al30."24hs".price')::VARCHAR AS DOUBLE) AS mep
FROM bodies
