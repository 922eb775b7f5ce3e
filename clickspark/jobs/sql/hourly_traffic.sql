SELECT source, hour_start, count(*) AS n_clicks, count(DISTINCT ip) AS n_ips,
       count(DISTINCT (ip, device, os)) FILTER (ip + device + os IS NOT NULL) AS n_visitors,
       CASE WHEN source = 'labelled' THEN count(*) FILTER (is_attributed = 1) END AS n_attributed,
       n_attributed / n_clicks AS attribution_rate
FROM {{timed_clicks}}
WHERE click_time IS NOT NULL
GROUP BY source, hour_start
