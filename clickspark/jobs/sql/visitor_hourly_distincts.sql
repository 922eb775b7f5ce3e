WITH clicks AS (
    FROM {{timed_clicks}}
    WHERE source = 'labelled' AND ip + device + os + channel + day IS NOT NULL
)
SELECT *
FROM (SELECT ip, device, os, channel, hour_start, count(DISTINCT app) AS unique_apps_hour
      FROM clicks GROUP BY ALL)
JOIN (SELECT ip, device, os, hour_start, count(DISTINCT channel) AS unique_channels_hour
      FROM clicks GROUP BY ALL) USING (ip, device, os, hour_start)
