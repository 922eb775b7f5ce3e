SELECT feature, feature_value, count(*) AS n_rows,
       count(*) FILTER (is_attributed = 1) AS n_attributed, n_attributed / n_rows AS rate
FROM {{category_values}}
WHERE source = 'labelled' AND feature_value IS NOT NULL
GROUP BY feature, feature_value
