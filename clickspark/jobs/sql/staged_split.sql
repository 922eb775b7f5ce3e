SELECT split, id, ip, app, device, os, channel, click_time, is_attributed FROM {{date_splits}}
