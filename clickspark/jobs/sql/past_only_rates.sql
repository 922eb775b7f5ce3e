SELECT source, id,
       max(rate) FILTER (feature = 'app') AS app_rate,
       max(rate) FILTER (feature = 'device') AS device_rate,
       max(rate) FILTER (feature = 'os') AS os_rate,
       max(rate) FILTER (feature = 'channel') AS channel_rate,
       max(rate) FILTER (feature = 'hour') AS hour_rate
FROM {{past_rates}}
GROUP BY source, id
