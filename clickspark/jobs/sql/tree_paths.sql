-- Every node of the imported model that each click passes, with the value tested there.
WITH RECURSIVE clicks AS (
    SELECT source, id, [ip, app, device, os, channel, hour, minute] AS inputs FROM {{timed_clicks}}
), nodes AS (
    SELECT *, list_position(['ip', 'app', 'device', 'os', 'channel', 'hour', 'minute'], feature)
              AS place
    FROM model_nodes
), walk AS (
    SELECT *, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 1)) AS tree_no, 1 AS node_no
    FROM clicks
    UNION ALL
    SELECT source, id, inputs, tree_no,
           2 * node_no + CASE WHEN inputs[place] IS NULL THEN NOT null_left
                              WHEN kind = 'number' THEN inputs[place] > threshold
                              ELSE NOT list_contains(left_values, inputs[place]) END::INT
    FROM walk
    JOIN nodes USING (tree_no, node_no)
    WHERE kind <> 'leaf'
)
SELECT source, id, tree_no, kind, feature, inputs[place] AS tested, leaf_value
FROM walk
JOIN nodes USING (tree_no, node_no)
