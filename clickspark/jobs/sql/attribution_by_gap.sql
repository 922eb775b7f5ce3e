WITH banded AS (
    SELECT is_attributed,
           [CASE WHEN gap IS NULL THEN 'none' WHEN gap < 0 THEN 'negative' WHEN gap = 0 THEN 'zero'
                 WHEN gap < 10 THEN 'under_10' WHEN gap < 60 THEN 'under_60'
                 WHEN gap < 900 THEN 'under_900' ELSE 'longer' END
            FOR gap IN [prev_click_sec, next_click_sec]] AS bands
    FROM labelled_log
    JOIN {{arrival_gaps}} USING (row_id)
)
SELECT bands[1] AS prev_band, bands[2] AS next_band, count(*) AS n_clicks,
       count(*) FILTER (is_attributed = 1) AS n_attributed,
       n_attributed / n_clicks AS attribution_rate
FROM banded
GROUP BY prev_band, next_band
