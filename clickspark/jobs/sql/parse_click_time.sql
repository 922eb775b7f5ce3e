SELECT line_id, click_time AS delivered,
       CASE WHEN try_cast(click_time AS TIMESTAMP_S)::VARCHAR = click_time
                 AND length(click_time) = 19
            THEN try_cast(click_time AS TIMESTAMP) END AS click_time
FROM {{csv_records}}
WHERE own_field = 'is_attributed' AND outcome IN ('accepted', 'bad_value')
