WITH counts AS (
    SELECT split, ip, app, device, os, day, hour, count(channel) AS n
    FROM {{date_splits}}
    WHERE ip + app + device + os + day IS NOT NULL
    GROUP BY ALL
)
SELECT split, id, coalesce(n, typical) AS user_clicks_this_hour_count
FROM {{date_splits}}
LEFT JOIN counts USING (split, ip, app, device, os, day, hour)
LEFT JOIN (SELECT split, floor(avg(n))::BIGINT AS typical FROM counts GROUP BY split) USING (split)
