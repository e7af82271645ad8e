-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit is then looked for.
WITH strays AS (
    SELECT campaign_id, count(*) AS n_rows,
           translate(trim(campaign_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM donation_history
    WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
    GROUP BY campaign_id
), positions AS (
    SELECT campaign_id, text, word, unnest(range(length(text) + 1)) AS i
    FROM strays JOIN (SELECT campaign_id AS word FROM campaigns)
      ON CASE WHEN abs(length(text) - length(word)) <= 1 THEN levenshtein(text, word) <= 4 END
), candidates AS (
    SELECT DISTINCT campaign_id, word, (text <> word)::INT AS distance
    FROM positions
    WHERE left(text, i) = left(word, i)
      AND (substr(text, i + 2) IN (substr(word, i + 2), substr(word, i + 1))
           OR substr(text, i + 1) = substr(word, i + 2))
), nearest AS (
    SELECT * FROM candidates QUALIFY distance = min(distance) OVER (PARTITION BY campaign_id)
)
SELECT campaign_id, n_rows, min(word) AS matched_id, min(distance) AS distance,
       count(word) AS n_candidates
FROM strays LEFT JOIN nearest USING (campaign_id)
GROUP BY campaign_id, n_rows
