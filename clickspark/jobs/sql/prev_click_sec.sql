SELECT source, id, prev_click_sec FROM {{behaviour_features}}
