WITH placed AS (
    SELECT *, avg(is_attributed) OVER () AS overall_rate,
           10 * (row_number() OVER (ORDER BY margin DESC, id) - 1) // count(*) OVER () + 1 AS decile
    FROM {{click_margins}}
    WHERE is_attributed IN (0, 1)
)
SELECT decile::INT AS decile, count(*) AS n_clicks, sum(is_attributed)::BIGINT AS n_attributed,
       avg(is_attributed) AS attribution_rate, avg(score) AS mean_score,
       attribution_rate / nullif(max(overall_rate), 0) AS lift
FROM placed
GROUP BY decile
