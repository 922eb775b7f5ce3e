WITH now AS (WITH labelled_log AS {{corrected_log}} FROM {{group_label_rate}})
SELECT now.*, avg(now.rate) OVER (PARTITION BY feature) AS fallback_rate, before.rate AS old_rate
FROM now
LEFT JOIN {{group_label_rate}} AS before USING (feature, feature_value)
