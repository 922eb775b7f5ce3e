WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY feature_value)
               + (count(*) OVER (PARTITION BY feature, feature_value) - 1) / 2 AS mean_rank
    FROM {{behaviour_values}}
    WHERE is_attributed IN (0, 1) AND feature_value IS NOT NULL
), totals AS (
    SELECT feature,
           count(*) FILTER (is_attributed = 1) AS n_positive,
           count(*) FILTER (is_attributed = 0) AS n_negative,
           (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc
    FROM {{behaviour_names}}
    LEFT JOIN ranked USING (feature)
    GROUP BY feature
)
SELECT feature, n_positive + n_negative AS n_rows, auc FROM totals
