SELECT source, id, user_clicks_this_hour_count FROM {{behaviour_features}}
