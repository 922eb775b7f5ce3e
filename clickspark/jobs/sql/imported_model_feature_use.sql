SELECT feature, n_splits, n_trees, count(id) AS n_visits, count(id) - count(tested) AS n_null_visits
FROM (SELECT feature, count(*) AS n_splits, count(DISTINCT tree_no) AS n_trees
      FROM model_nodes WHERE kind <> 'leaf' GROUP BY feature)
LEFT JOIN (FROM {{tree_paths}} WHERE source = 'scoring') USING (feature)
GROUP BY feature, n_splits, n_trees
