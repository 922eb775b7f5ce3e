SELECT line_id, ip::BIGINT AS ip, app::INT AS app, device::INT AS device, os::INT AS os,
       channel::INT AS channel, click_time::TIMESTAMP AS click_time, own_value::INT AS is_attributed
FROM {{csv_records}}
WHERE own_field = 'is_attributed' AND outcome = 'accepted'
