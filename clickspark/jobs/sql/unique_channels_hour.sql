SELECT source, id, unique_channels_hour FROM {{behaviour_features}}
