WITH assigned AS (
    SELECT 'pooled' AS scheme, split, id, click_time, is_attributed FROM {{position_splits}}
    UNION ALL
    SELECT 'staged', coalesce(split, 'dropped'), id, click_time, is_attributed
    FROM {{union_logs}}
    LEFT JOIN (SELECT source, id, split FROM {{date_splits}}) USING (source, id)
)
SELECT scheme, split, count(id) AS n_rows,
       count(*) FILTER (is_attributed = 1) AS n_positive,
       count(*) FILTER (is_attributed = 0) AS n_negative,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM (VALUES ('staged', 'train'), ('staged', 'valid'), ('staged', 'test'), ('staged', 'dropped'),
             ('pooled', 'train'), ('pooled', 'valid'), ('pooled', 'test')) AS listed(scheme, split)
LEFT JOIN assigned USING (scheme, split)
GROUP BY scheme, split
