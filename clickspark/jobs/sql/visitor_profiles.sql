SELECT ip, device, os, count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed,
       count(DISTINCT app) AS n_apps, count(DISTINCT channel) AS n_channels,
       count(DISTINCT hour_start) AS n_active_hours,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM {{timed_clicks}}
WHERE ip + device + os IS NOT NULL
GROUP BY ip, device, os
