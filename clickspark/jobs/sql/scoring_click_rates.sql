WITH rates AS {{group_label_rate}},
long AS (
    SELECT id, feature, coalesce(rate, fallback_rate) AS rate
    FROM {{category_values}}
    LEFT JOIN rates USING (feature, feature_value)
    LEFT JOIN (SELECT feature, avg(rate) AS fallback_rate FROM rates GROUP BY ALL) USING (feature)
    WHERE source = 'scoring'
)
SELECT id AS click_id,
       max(rate) FILTER (feature = 'app') AS app_rate,
       max(rate) FILTER (feature = 'device') AS device_rate,
       max(rate) FILTER (feature = 'os') AS os_rate,
       max(rate) FILTER (feature = 'channel') AS channel_rate,
       max(rate) FILTER (feature = 'hour') AS hour_rate
FROM long
GROUP BY id
