SELECT * FROM labelled_log ORDER BY row_id LIMIT 10000
