WITH scored AS (FROM {{past_rates}} WHERE source = 'labelled'),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY click_date, feature ORDER BY rate)
               + (count(*) OVER (PARTITION BY click_date, feature, rate) - 1) / 2 AS mean_rank
    FROM scored
    WHERE is_attributed IN (0, 1)
), totals AS (
    SELECT click_date, feature, count(rate) AS n_scored,
           count(*) FILTER (is_attributed = 1) AS n_positive,
           count(*) FILTER (is_attributed = 0) AS n_negative,
           (avg(mean_rank) FILTER (is_attributed = 1) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc
    FROM (SELECT DISTINCT click_date, feature FROM scored)
    LEFT JOIN ranked USING (click_date, feature)
    GROUP BY click_date, feature
)
SELECT click_date, feature,
       (SELECT count(*) FROM labelled_log WHERE click_time::DATE < click_date) AS n_train,
       n_positive + n_negative AS n_valid, CASE WHEN n_scored > 0 THEN auc END AS auc
FROM totals
WHERE click_date > (SELECT min(click_time)::DATE FROM labelled_log)
