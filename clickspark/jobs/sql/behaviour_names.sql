SELECT unnest(['prev_click_sec', 'next_click_sec', 'user_clicks_this_hour_count',
               'unique_apps_hour', 'unique_apps', 'unique_channels_hour', 'unique_channels'])
       AS feature
