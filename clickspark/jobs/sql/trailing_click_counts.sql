SELECT source, id,
       CASE WHEN ip + app + device + os + day IS NOT NULL
            THEN count(channel) OVER (in_time RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW)
       END AS clicks_last_quarter,
       CASE WHEN ip + app + device + os + day IS NOT NULL
            THEN count(channel) OVER (in_time RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
       END AS clicks_last_hour
FROM {{timed_clicks}}
WINDOW in_time AS (PARTITION BY ip, app, device, os ORDER BY epoch_us(click_time))
