-- The columns of suffix_tree_scores that depend on the root of the tree alone.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5)
                 / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
