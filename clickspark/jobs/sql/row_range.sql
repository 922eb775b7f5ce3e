SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_position, * EXCLUDE (row_id)
FROM labelled_log
QUALIFY row_position - 7 * count(*) OVER () // 9 BETWEEN 0 AND 40000000 - 1
