SELECT row_position, split,
       CASE WHEN source = 'labelled' THEN id END AS row_id,
       CASE WHEN source = 'scoring' THEN id END AS click_id,
       ip, app, device, os, channel, click_time, is_attributed
FROM {{position_splits}}
