-- Each click with its margin and score under the whole imported model.
SELECT *, 1 / (1 + exp(-margin)) AS score
FROM {{position_splits}}
JOIN (SELECT source, id, sum(leaf_value) AS margin
      FROM {{tree_paths}} WHERE kind = 'leaf' GROUP BY source, id) USING (source, id)
