WITH shifts AS (
    SELECT split, feature,
           abs(n_train / nullif(sum(n_train) OVER pair, 0)
               - n_here / nullif(sum(n_here) OVER pair, 0)) AS shift
    FROM {{split_value_counts}}
    WINDOW pair AS (PARTITION BY split, feature)
)
SELECT split, feature, sum(shift) / 2 AS distance, max(shift) AS max_shift
FROM shifts
GROUP BY split, feature
