WITH now AS (WITH labelled_log AS {{corrected_log}} FROM {{arrival_gaps}})
SELECT now.row_id, before.row_id IS NULL AS is_new, now.prev_click_sec, now.next_click_sec
FROM now
LEFT JOIN {{arrival_gaps}} AS before ON before.row_id = now.row_id
WHERE before.row_id IS NULL
   OR now.prev_click_sec IS DISTINCT FROM before.prev_click_sec
   OR now.next_click_sec IS DISTINCT FROM before.next_click_sec
