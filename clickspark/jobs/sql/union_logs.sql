SELECT 'labelled' AS source, row_id AS id, ip, app, device, os, channel, click_time, is_attributed
FROM labelled_log
UNION ALL
SELECT 'scoring', click_id, ip, app, device, os, channel, click_time, NULL
FROM scoring_log
