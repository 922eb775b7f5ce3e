SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (outcome = 'blank') AS n_blank,
       count(*) FILTER (outcome = 'missing_column') AS n_missing_column,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
       count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM {{csv_records}}
WHERE own_field = 'is_attributed'
GROUP BY file_id
