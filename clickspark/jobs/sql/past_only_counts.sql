SELECT source, id,
       CASE WHEN ip + app + device + os + day IS NOT NULL THEN count(channel)
            OVER (PARTITION BY ip, app, device, os, hour_start ORDER BY source, id)
       END AS hour_clicks_so_far,
       CASE WHEN ip + device + os + channel IS NOT NULL THEN count(DISTINCT app)
            OVER (PARTITION BY ip, device, os, channel ORDER BY source, id)
       END AS unique_apps_so_far,
       CASE WHEN ip + device + os IS NOT NULL THEN count(DISTINCT channel)
            OVER (PARTITION BY ip, device, os ORDER BY source, id)
       END AS unique_channels_so_far
FROM {{timed_clicks}}
