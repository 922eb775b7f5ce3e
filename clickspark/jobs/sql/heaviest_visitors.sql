WITH peaks AS (
    SELECT ip, device, os, max(n) AS peak_hour_clicks
    FROM (SELECT ip, device, os, hour_start, count(click_time) AS n
          FROM {{timed_clicks}} GROUP BY ALL)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_clicks DESC, ip, device, os)::INT AS place, ip, device, os,
       n_clicks, n_clicks / sum(n_clicks) OVER () AS click_share, peak_hour_clicks, n_attributed
FROM {{visitor_profiles}}
JOIN peaks USING (ip, device, os)
QUALIFY place <= 100
