SELECT *
FROM labelled_log
WHERE click_time::TIME > (SELECT min(click_time)::TIME FROM scoring_log)
  AND click_time::TIME < (SELECT max(click_time)::TIME FROM scoring_log)
