-- The rows of the pooled plan's three splits.
SELECT CASE WHEN source = 'scoring' THEN 'test'
            WHEN row_position < (SELECT count(*) - count(*) // 10 FROM labelled_log) THEN 'train'
            ELSE 'valid' END AS split,
       *
FROM (SELECT *, row_number() OVER (ORDER BY source, id) - 1 AS row_position FROM {{timed_clicks}})
