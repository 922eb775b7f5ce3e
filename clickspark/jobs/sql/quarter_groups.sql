SELECT split, ip, app, device, os, day, quarter, count(channel) AS n
FROM {{date_splits}}
WHERE ip + app + device + os + day IS NOT NULL
GROUP BY ALL
