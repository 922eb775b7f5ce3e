SELECT channel, hour_start, count(*) AS n_clicks, avg(score) AS mean_score, max(score) AS max_score
FROM {{click_margins}}
WHERE source = 'scoring' AND channel IS NOT NULL AND click_time IS NOT NULL
GROUP BY channel, hour_start
