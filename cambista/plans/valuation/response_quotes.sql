-- uses: provider_responses
SELECT fetched_at AS timestamp, provider, blue, mep
FROM provider_responses
WHERE http_status NOT BETWEEN 400 AND 599 AND object IS NOT NULL
