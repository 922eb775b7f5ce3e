SELECT ip, app, device, os, day, hour, count(channel) AS n_clicks
FROM {{timed_clicks}}
WHERE ip + app + device + os + day IS NOT NULL
GROUP BY ALL
