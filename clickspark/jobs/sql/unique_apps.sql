SELECT source, id, unique_apps FROM {{behaviour_features}}
