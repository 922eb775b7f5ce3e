-- Every pooled row with the seven features of the pooled plan. A null key joins no group.
WITH clicks AS {{position_splits}}
SELECT clicks.*,
       CASE WHEN ip + device + os IS NOT NULL
            THEN (epoch_us(click_time) - epoch_us(lag(click_time) OVER arrival)) / 1e6
       END AS prev_click_sec,
       CASE WHEN ip + device + os IS NOT NULL
            THEN abs(epoch_us(click_time) - epoch_us(lead(click_time) OVER arrival)) / 1e6
       END AS next_click_sec,
       n_clicks AS user_clicks_this_hour_count,
       unique_apps_hour, unique_apps, unique_channels_hour, unique_channels
FROM clicks
LEFT JOIN {{group_count}} USING (ip, app, device, os, day, hour)
LEFT JOIN {{group_distinct_count}} USING (ip, device, os, channel)
LEFT JOIN (SELECT ip, device, os, channel, day, hour, count(DISTINCT app) AS unique_apps_hour
           FROM clicks GROUP BY ALL) USING (ip, device, os, channel, day, hour)
LEFT JOIN (SELECT ip, device, os, day, hour, count(DISTINCT channel) AS unique_channels_hour
           FROM clicks GROUP BY ALL) USING (ip, device, os, day, hour)
LEFT JOIN (SELECT ip, device, os, count(DISTINCT channel) AS unique_channels
           FROM clicks GROUP BY ALL) USING (ip, device, os)
WINDOW arrival AS (PARTITION BY ip, device, os, day ORDER BY row_position)
