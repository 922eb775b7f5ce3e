WITH long AS (
    FROM {{category_values}}
    JOIN (SELECT source, id, split FROM {{position_splits}}) USING (source, id)
), bins AS (
    SELECT feature, feature_value,
           least(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value) - 1,
                 98)::INT AS bin
    FROM long
    WHERE split = 'train' AND feature_value IS NOT NULL
    GROUP BY feature, feature_value
)
SELECT split, id,
       coalesce(max(bin) FILTER (feature = 'app'), 99) AS app_bin,
       coalesce(max(bin) FILTER (feature = 'device'), 99) AS device_bin,
       coalesce(max(bin) FILTER (feature = 'os'), 99) AS os_bin,
       coalesce(max(bin) FILTER (feature = 'channel'), 99) AS channel_bin,
       coalesce(max(bin) FILTER (feature = 'hour'), 99) AS hour_bin,
       is_attributed,
       (CASE is_attributed WHEN 1 THEN 99 WHEN 0 THEN 1 END)::DOUBLE AS weight
FROM long
LEFT JOIN bins USING (feature, feature_value)
GROUP BY split, id, is_attributed
