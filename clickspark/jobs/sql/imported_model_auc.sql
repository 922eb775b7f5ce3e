WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY split ORDER BY margin)
               + (count(*) OVER (PARTITION BY split, margin) - 1) / 2 AS mean_rank
    FROM {{click_margins}}
    WHERE is_attributed IN (0, 1)
)
SELECT split,
       count(*) FILTER (is_attributed = 1) AS n_positive,
       count(*) FILTER (is_attributed = 0) AS n_negative,
       (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
           / nullif(n_negative, 0) AS auc
FROM (SELECT unnest(['train', 'valid']) AS split)
LEFT JOIN ranked USING (split)
GROUP BY split
