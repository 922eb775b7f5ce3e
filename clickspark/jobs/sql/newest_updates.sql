SELECT DISTINCT row_id, * EXCLUDE (row_id),
       count(DISTINCT update_id) OVER (PARTITION BY row_id) AS n_versions
FROM labelled_updates
QUALIFY update_id = max(update_id) OVER (PARTITION BY row_id)
