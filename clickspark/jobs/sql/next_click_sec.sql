SELECT source, id, next_click_sec FROM {{behaviour_features}}
