-- One row for each row of the date splits and each category, with its train rate.
WITH rates AS {{attribution_rate_lookup}}
SELECT split, id, is_attributed, feature, coalesce(rate, fallbacks.fallback_rate) AS rate
FROM {{category_values}}
JOIN (SELECT source, id, split FROM {{date_splits}}) USING (source, id)
LEFT JOIN rates USING (feature, feature_value)
LEFT JOIN (SELECT DISTINCT feature, fallback_rate FROM rates) AS fallbacks USING (feature)
