-- The columns of `perplexity_scores` that do not depend on word order, given a table `held_out_ids`.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(words || [' end']) AS token
    FROM {{document_words}}
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
