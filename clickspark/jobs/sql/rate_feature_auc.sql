WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature, split ORDER BY rate)
               + (count(*) OVER (PARTITION BY feature, split, rate) - 1) / 2 AS mean_rank
    FROM {{split_rates}}
    WHERE is_attributed IN (0, 1)
), totals AS (
    SELECT feature, split, count(rate) AS n_scored,
           count(*) FILTER (is_attributed = 1) AS n_positive,
           count(*) FILTER (is_attributed = 0) AS n_negative,
           (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc
    FROM (SELECT feature, unnest(['train', 'valid']) AS split
          FROM (SELECT unnest(['app', 'device', 'os', 'channel', 'hour']) AS feature))
    LEFT JOIN ranked USING (feature, split)
    GROUP BY feature, split
)
SELECT feature, split, n_positive, n_negative, CASE WHEN n_scored > 0 THEN auc END AS auc
FROM totals
