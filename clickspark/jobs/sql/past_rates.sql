-- One row for each click and category, with the rate fitted on the dates before the click's.
WITH long AS {{category_values}},
rates AS (
    SELECT dates.click_date, feature, feature_value,
           count(*) FILTER (is_attributed = 1) / count(*) AS rate
    FROM (SELECT DISTINCT click_date FROM long) AS dates
    JOIN long ON long.click_date < dates.click_date
    WHERE source = 'labelled' AND feature_value IS NOT NULL
    GROUP BY ALL
)
SELECT long.*, coalesce(rate, fallback_rate) AS rate
FROM long
LEFT JOIN rates USING (click_date, feature, feature_value)
LEFT JOIN (SELECT click_date, feature, favg(rate) AS fallback_rate FROM rates GROUP BY ALL)
       USING (click_date, feature)
