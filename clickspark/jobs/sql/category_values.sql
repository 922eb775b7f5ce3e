-- One row for each click and each of its five categories.
SELECT source, id, click_date, is_attributed,
       unnest(['app', 'device', 'os', 'channel', 'hour']) AS feature,
       unnest([app, device, os, channel, hour]) AS feature_value
FROM {{timed_clicks}}
