-- Both logs with every part of the click time that other statements group by.
SELECT *,
       day(click_time)::INT AS day,
       hour(click_time)::INT AS hour,
       minute(click_time)::INT AS minute,
       (4 * hour(click_time) + minute(click_time) // 15)::INT AS quarter,
       click_time::DATE AS click_date,
       date_trunc('hour', click_time) AS hour_start
FROM {{union_logs}}
