SELECT split, id, ip, app, device, os, channel, is_attributed, day, hour, minute, quarter
FROM {{date_splits}}
