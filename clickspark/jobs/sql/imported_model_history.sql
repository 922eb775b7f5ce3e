WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY iteration, split ORDER BY margin)
               + (count(*) OVER (PARTITION BY iteration, split, margin) - 1) / 2 AS mean_rank
    FROM {{iteration_margins}}
    WHERE is_attributed IN (0, 1)
), totals AS (
    SELECT iteration, split,
           avg(ln(1 + exp(CASE WHEN is_attributed = 1 THEN -margin ELSE margin END))) AS log_loss,
           count(*) FILTER (is_attributed = 1) AS n_positive,
           count(*) FILTER (is_attributed = 0) AS n_negative,
           (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc
    FROM (SELECT DISTINCT tree_no AS iteration, unnest(['train', 'valid']) AS split
          FROM model_nodes)
    LEFT JOIN ranked USING (iteration, split)
    GROUP BY iteration, split
)
SELECT iteration, split, auc, log_loss FROM totals
