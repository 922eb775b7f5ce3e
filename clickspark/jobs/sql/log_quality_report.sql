WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY source, ip, app, device, os, channel, click_time,
                                           is_attributed) > 1 AS is_repeat,
           epoch_us(max(click_time) OVER (PARTITION BY source ORDER BY id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               - epoch_us(click_time) AS lag_us
    FROM {{union_logs}}
)
SELECT source, count(id) AS n_rows,
       count(id) FILTER (ip + app + device + os + channel IS NULL) AS n_null_code,
       count(id) FILTER (click_time IS NULL) AS n_null_time,
       count(id) FILTER (source = 'labelled' AND is_attributed IS NULL) AS n_null_label,
       count(id) FILTER (is_repeat) AS n_repeats,
       count(id) FILTER (lag_us > 0) AS n_late,
       greatest(max(lag_us), 0) / 1e6 AS max_late_sec
FROM (SELECT unnest(['labelled', 'scoring']) AS source)
LEFT JOIN marked USING (source)
GROUP BY source
