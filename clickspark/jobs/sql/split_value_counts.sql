-- For valid and test and six features, every value's rows there and in train.
WITH long AS (
    SELECT split, unnest(['ip', 'app', 'device', 'os', 'channel', 'hour']) AS feature,
           unnest([ip, app, device, os, channel, hour]) AS feature_value
    FROM {{date_splits}}
)
SELECT listed.split, feature, feature_value,
       count(*) FILTER (long.split = 'train') AS n_train,
       count(*) FILTER (long.split = listed.split) AS n_here
FROM (SELECT feature, unnest(['valid', 'test']) AS split
      FROM (SELECT unnest(['ip', 'app', 'device', 'os', 'channel', 'hour']) AS feature)) AS listed
LEFT JOIN long USING (feature)
GROUP BY listed.split, feature, feature_value
