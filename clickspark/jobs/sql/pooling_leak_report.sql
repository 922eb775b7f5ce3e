WITH alone AS (
    WITH scoring_log AS (SELECT * FROM main.scoring_log WHERE false)
    SELECT id, feature, feature_value AS alone_value FROM {{behaviour_values}}
)
SELECT feature,
       count(*) FILTER (feature_value IS DISTINCT FROM alone_value) AS n_changed,
       count(*) FILTER (feature_value IS NOT NULL AND alone_value IS NULL) AS n_filled
FROM {{behaviour_names}}
LEFT JOIN (FROM {{behaviour_values}} JOIN alone USING (id, feature) WHERE source = 'labelled')
       USING (feature)
GROUP BY feature
