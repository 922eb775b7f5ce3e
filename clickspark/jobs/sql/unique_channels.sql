SELECT source, id, unique_channels FROM {{behaviour_features}}
