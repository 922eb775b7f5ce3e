SELECT ip, device, os, channel, count(DISTINCT app) AS unique_apps
FROM {{union_logs}}
WHERE ip + device + os + channel IS NOT NULL
GROUP BY ALL
