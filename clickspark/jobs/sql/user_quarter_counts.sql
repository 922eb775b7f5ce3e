WITH counts AS (
    SELECT ip, app, device, os, click_time::DATE AS click_date,
           time_bucket(INTERVAL 15 MINUTE, click_time) AS quarter_start, count(channel) AS n
    FROM labelled_log
    WHERE ip + app + device + os IS NOT NULL AND click_time IS NOT NULL
    GROUP BY ALL
)
SELECT ip, app, device, os, quarter_start,
       counts.n AS user_clicks_this_quarter_count,
       back_1.n AS user_clicks_quarter_count_1,
       back_2.n AS user_clicks_quarter_count_2
FROM counts
LEFT JOIN (SELECT * REPLACE (quarter_start + INTERVAL 15 MINUTE AS quarter_start) FROM counts)
       AS back_1 USING (ip, app, device, os, click_date, quarter_start)
LEFT JOIN (SELECT * REPLACE (quarter_start + INTERVAL 30 MINUTE AS quarter_start) FROM counts)
       AS back_2 USING (ip, app, device, os, click_date, quarter_start)
