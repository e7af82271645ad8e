-- The ten documents that BM25 ranks best for every twentieth one, by scoring all of them.
-- Term scores are rounded up to 2^-32, so that their sums are exact and equal documents tie.
WITH uses AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS frequency,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS n_docs,
           (SELECT count(*) FROM documents) AS total, sum(count(*)) OVER () AS total_length
    FROM uses GROUP BY doc_id, term
), scored AS (
    SELECT doc_id, term,
           1.2 * (0.25 + 0.75 * length::DOUBLE * total / total_length) AS damping,
           ln((total + 1) / (n_docs + 0.5)) * frequency * 2.2 / (frequency + damping) AS score
    FROM postings
)
SELECT query.doc_id AS query_id,
       row_number() OVER (
           PARTITION BY query.doc_id ORDER BY sum(ceil(hit.score * 2 ** 32)) DESC, hit.doc_id
       )::INT AS rank,
       hit.doc_id, sum(ceil(hit.score * 2 ** 32)) / 2 ** 32 AS score
FROM postings AS query JOIN scored AS hit USING (term)
WHERE query.doc_id % 20 = 0
GROUP BY query.doc_id, hit.doc_id
QUALIFY rank <= 10
