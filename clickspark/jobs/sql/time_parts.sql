SELECT source, id, click_date, epoch_us(click_time::TIME) / 1e6 AS second_of_day,
       day, hour, minute, quarter
FROM {{timed_clicks}}
