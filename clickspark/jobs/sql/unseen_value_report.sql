SELECT split, feature, sum(n_here)::BIGINT AS n_rows,
       sum(if(feature_value IS NULL, n_here, 0))::BIGINT AS n_null,
       sum(if(feature_value IS NOT NULL AND n_train = 0, n_here, 0))::BIGINT AS n_unseen_rows,
       count(feature_value) FILTER (n_train = 0 AND n_here > 0) AS n_unseen_values
FROM {{split_value_counts}}
GROUP BY split, feature
