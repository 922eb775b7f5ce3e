-- One row for each pooled row and each of its seven features.
SELECT source, id, is_attributed, feature, feature_value::DOUBLE AS feature_value
FROM {{behaviour_features}}
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (
    prev_click_sec, next_click_sec, user_clicks_this_hour_count,
    unique_apps_hour, unique_apps, unique_channels_hour, unique_channels))
