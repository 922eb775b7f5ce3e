-- Each click's margin after each tree of the imported model.
SELECT source, id, split, is_attributed, tree_no AS iteration,
       sum(leaf_value) OVER (PARTITION BY source, id ORDER BY tree_no) AS margin
FROM {{tree_paths}}
JOIN {{position_splits}} USING (source, id)
WHERE kind = 'leaf'
