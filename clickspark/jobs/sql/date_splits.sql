-- The rows of the staged plan's three splits.
SELECT CASE WHEN source = 'scoring' THEN 'test'
            WHEN click_date = DATE '2017-11-09' THEN 'valid'
            ELSE 'train' END AS split,
       *
FROM {{timed_clicks}}
WHERE source = 'scoring'
   OR click_date BETWEEN DATE '2017-11-07' AND DATE '2017-11-09'
      AND id IN (SELECT row_id FROM {{filter_time_of_day}})
