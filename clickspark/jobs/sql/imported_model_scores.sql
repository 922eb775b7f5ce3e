SELECT id AS click_id, score AS is_attributed FROM {{click_margins}} WHERE source = 'scoring'
