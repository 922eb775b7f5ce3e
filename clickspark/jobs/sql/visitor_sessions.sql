WITH marked AS (
    SELECT *, epoch_us(click_time) - epoch_us(lag(click_time) OVER (
                  PARTITION BY ip, device, os ORDER BY click_time)) > 900000000 AS starts
    FROM labelled_log
    WHERE ip + device + os IS NOT NULL AND click_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ip, device, os ORDER BY click_time)
              AS session_no
    FROM marked
)
SELECT ip, device, os, min(click_time) AS session_start, max(click_time) AS session_end,
       count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed,
       count(DISTINCT app) AS n_apps, count(DISTINCT channel) AS n_channels
FROM numbered
GROUP BY ip, device, os, session_no
