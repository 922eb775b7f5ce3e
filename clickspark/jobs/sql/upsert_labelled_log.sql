WITH winners AS (SELECT * EXCLUDE (sent_at, n_versions) FROM {{newest_updates}})
SELECT *, NULL::BIGINT AS update_id, 'untouched' AS outcome
FROM main.labelled_log
ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT winners.*,
       CASE WHEN row_id NOT IN (SELECT row_id FROM main.labelled_log) THEN 'inserted'
            WHEN row_id IN (SELECT row_id FROM (SELECT * EXCLUDE (update_id) FROM winners
                                                INTERSECT FROM main.labelled_log)) THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM winners
