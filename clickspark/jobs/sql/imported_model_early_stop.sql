WITH history AS (
    SELECT iteration, auc FROM {{imported_model_history}} WHERE split = 'valid'
), records AS (
    SELECT * FROM history
    QUALIFY iteration = 1 OR auc > max(auc) OVER (
        ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), best AS (
    SELECT * FROM records
    QUALIFY coalesce(lead(iteration) OVER (ORDER BY iteration) > iteration + 5, true)
    ORDER BY iteration LIMIT 1
)
SELECT id AS click_id, iteration AS best_iteration, auc AS valid_auc,
       1 / (1 + exp(-margin)) AS is_attributed
FROM {{iteration_margins}}
JOIN best USING (iteration)
WHERE source = 'scoring'
