SELECT DISTINCT ip, device, os, click_date,
       count(*) OVER (PARTITION BY ip, device, os, click_date) AS n_clicks,
       count(*) OVER to_date AS clicks_to_date,
       count(DISTINCT app) OVER to_date AS apps_to_date,
       count(DISTINCT channel) OVER to_date AS channels_to_date
FROM {{timed_clicks}}
WHERE ip + device + os + day IS NOT NULL
WINDOW to_date AS (PARTITION BY ip, device, os ORDER BY click_date)
