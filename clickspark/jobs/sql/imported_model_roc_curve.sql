WITH points AS (
    SELECT row_number() OVER downwards AS point_no, margin,
           sum(count(*) FILTER (is_attributed = 1)) OVER downwards::BIGINT AS true_positives,
           sum(count(*) FILTER (is_attributed = 0)) OVER downwards::BIGINT AS false_positives
    FROM {{click_margins}}
    WHERE is_attributed IN (0, 1)
    GROUP BY margin
    WINDOW downwards AS (ORDER BY margin DESC)
)
SELECT *,
       true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_share
FROM points
