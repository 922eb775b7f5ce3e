SELECT source, id, unique_apps_hour FROM {{behaviour_features}}
