SELECT ip, app, device, os, time_bucket(INTERVAL 15 MINUTE, click_time) AS quarter_start,
       count(channel) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed
FROM {{corrected_log}}
WHERE ip + app + device + os IS NOT NULL AND click_time IS NOT NULL
GROUP BY ALL
