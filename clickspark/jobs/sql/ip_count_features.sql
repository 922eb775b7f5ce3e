SELECT source, id,
       CASE WHEN ip + day IS NOT NULL
            THEN count(channel) OVER (PARTITION BY ip, day, hour) END AS ip_day_hour_count,
       CASE WHEN ip + app IS NOT NULL
            THEN count(channel) OVER (PARTITION BY ip, app) END AS ip_app_count,
       CASE WHEN ip + app + os IS NOT NULL
            THEN count(channel) OVER (PARTITION BY ip, app, os) END AS ip_app_os_count
FROM {{timed_clicks}}
