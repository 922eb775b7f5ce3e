SELECT feature, avg(feature_value) AS mean_value, min(feature_value) AS min_value,
       max(feature_value) AS max_value,
       (count(id) - count(feature_value)) / nullif(count(id), 0) AS null_share
FROM {{behaviour_names}}
LEFT JOIN {{behaviour_values}} USING (feature)
GROUP BY feature
