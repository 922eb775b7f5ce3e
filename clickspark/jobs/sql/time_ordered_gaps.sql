WITH gaps AS (
    SELECT *,
           (micros - lag(micros) OVER visitor) / 1e6 AS prev_click_sec,
           (lead(micros) OVER visitor - micros) / 1e6 AS next_click_sec,
           CASE WHEN app IS NOT NULL THEN (lead(micros) OVER same_app - micros) / 1e6 END
               AS next_app_click_sec
    FROM (SELECT *, epoch_us(click_time) AS micros FROM {{timed_clicks}})
    WHERE ip + device + os + day IS NOT NULL
    WINDOW visitor AS (PARTITION BY ip, device, os, click_date ORDER BY micros, source, id),
           same_app AS (PARTITION BY ip, device, os, click_date, app ORDER BY micros, source, id)
)
SELECT source, id, prev_click_sec, next_click_sec, next_app_click_sec, mean_diff_click_seconds
FROM {{union_logs}}
LEFT JOIN (SELECT *, avg(prev_click_sec) OVER (PARTITION BY ip, device, os, click_date)
                     AS mean_diff_click_seconds
           FROM gaps) USING (source, id)
