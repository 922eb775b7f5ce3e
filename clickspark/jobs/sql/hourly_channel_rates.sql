SELECT channel, date_trunc('hour', click_time) AS hour_start, count(*) AS n_clicks,
       count(*) FILTER (is_attributed = 1) AS n_attributed,
       count(*) FILTER (is_attributed IS NULL) AS n_unsettled,
       n_attributed / n_clicks AS attribution_rate
FROM labelled_log
WHERE channel IS NOT NULL AND click_time IS NOT NULL
GROUP BY channel, hour_start
