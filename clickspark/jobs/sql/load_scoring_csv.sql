SELECT line_id, own_value::BIGINT AS click_id, ip::BIGINT AS ip, app::INT AS app,
       device::INT AS device, os::INT AS os, channel::INT AS channel,
       click_time::TIMESTAMP AS click_time
FROM {{csv_records}}
WHERE own_field = 'click_id' AND outcome = 'accepted'
