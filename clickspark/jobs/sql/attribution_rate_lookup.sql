WITH rates AS (
    SELECT feature, feature_value, count(*) AS n_rows,
           count(*) FILTER (is_attributed = 1) AS n_attributed, n_attributed / n_rows AS rate
    FROM {{category_values}}
    SEMI JOIN (FROM {{date_splits}} WHERE split = 'train') USING (source, id)
    WHERE feature_value IS NOT NULL
    GROUP BY feature, feature_value
)
SELECT *, favg(rate) OVER (PARTITION BY feature) AS fallback_rate FROM rates
