SELECT id AS row_id, * EXCLUDE (id) FROM {{staged_time_features}} WHERE split <> 'test'
