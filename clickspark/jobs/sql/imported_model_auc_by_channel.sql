WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY channel ORDER BY margin)
               + (count(*) OVER (PARTITION BY channel, margin) - 1) / 2 AS mean_rank
    FROM {{click_margins}}
    WHERE is_attributed IN (0, 1) AND channel IS NOT NULL
)
SELECT channel,
       count(*) FILTER (is_attributed = 1) AS n_positive,
       count(*) FILTER (is_attributed = 0) AS n_negative,
       (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
           / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY channel
