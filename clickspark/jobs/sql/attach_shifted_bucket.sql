WITH counts AS {{quarter_groups}}
SELECT split, id,
       now.n AS user_clicks_this_quarter_count,
       back_1.n AS user_clicks_quarter_count_1,
       back_2.n AS user_clicks_quarter_count_2
FROM {{date_splits}}
LEFT JOIN counts AS now USING (split, ip, app, device, os, day, quarter)
LEFT JOIN (SELECT * REPLACE (quarter + 1 AS quarter) FROM counts) AS back_1
       USING (split, ip, app, device, os, day, quarter)
LEFT JOIN (SELECT * REPLACE (quarter + 2 AS quarter) FROM counts) AS back_2
       USING (split, ip, app, device, os, day, quarter)
