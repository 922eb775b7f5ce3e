WITH splits AS {{date_splits}},
rates AS (
    SELECT ip, count(*) AS n, count(*) FILTER (is_attributed = 1) / n AS rate
    FROM splits
    WHERE split = 'train' AND ip IS NOT NULL
    GROUP BY ip
)
SELECT split, id, coalesce(n, 0) AS train_clicks,
       coalesce(rate, (SELECT avg(rate) FROM rates)) AS ip_rate
FROM splits
LEFT JOIN rates USING (ip)
