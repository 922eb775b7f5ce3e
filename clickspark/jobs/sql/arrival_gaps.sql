SELECT row_id,
       CASE WHEN ip + device + os IS NOT NULL
            THEN (epoch_us(click_time) - epoch_us(lag(click_time) OVER arrival)) / 1e6
       END AS prev_click_sec,
       CASE WHEN ip + device + os IS NOT NULL
            THEN abs(epoch_us(click_time) - epoch_us(lead(click_time) OVER arrival)) / 1e6
       END AS next_click_sec
FROM labelled_log
WINDOW arrival AS (PARTITION BY ip, device, os, day(click_time) ORDER BY row_id)
