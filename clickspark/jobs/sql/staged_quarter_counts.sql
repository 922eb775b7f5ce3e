SELECT split, id,
       coalesce(user_clicks_this_quarter_count, typical_count) AS user_clicks_this_quarter_count,
       coalesce(user_clicks_quarter_count_1, typical_count) AS user_clicks_quarter_count_1,
       coalesce(user_clicks_quarter_count_2, typical_count) AS user_clicks_quarter_count_2
FROM {{attach_shifted_bucket}}
LEFT JOIN {{mean_of_groups}} USING (split)
