SELECT min(click_time) AS first_click,
       max(click_time) AS last_click,
       epoch_us(min(click_time)::TIME) / 1e6 AS lower_sec,
       epoch_us(max(click_time)::TIME) / 1e6 AS upper_sec
FROM scoring_log
