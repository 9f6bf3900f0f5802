-- Walks every path, stopping where it meets itself.
-- uses: bom_edges
WITH RECURSIVE edges AS (
    SELECT parent_article_id AS parent, child_article_id AS child, sum(amount) AS amount
    FROM bom_edges WHERE amount > 0 GROUP BY ALL
), paths(root, node, units, visited) AS (
    SELECT parent, child, amount, [parent] FROM edges
    UNION ALL
    SELECT root, child, units * amount, list_append(visited, node)
    FROM paths JOIN edges ON parent = node WHERE NOT list_contains(visited, node)
), cyclic AS (
    SELECT DISTINCT root FROM paths WHERE list_contains(visited, node)
)
SELECT root AS set_article_id, node AS leaf_article_id, sum(units)::BIGINT AS units,
       max(len(visited))::INT AS depth, false AS is_cyclic
FROM paths WHERE root NOT IN (FROM cyclic) AND node NOT IN (SELECT parent FROM edges) GROUP BY ALL
UNION ALL
SELECT root, NULL, NULL, NULL, true FROM cyclic
