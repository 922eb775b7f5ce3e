SELECT *
FROM {{staged_time_features}}
JOIN {{staged_quarter_counts}} USING (split, id)
JOIN {{staged_hour_counts}} USING (split, id)
JOIN {{staged_attribution_rates}} USING (split, id)
