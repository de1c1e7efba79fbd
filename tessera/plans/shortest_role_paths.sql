-- Shortest path from the root role to every reachable role over the
-- undirected graph of each child's last parent; smallest path on ties.
WITH RECURSIVE edges AS (
    SELECT child, parent FROM (
        SELECT child, parent, row_number() OVER (PARTITION BY child ORDER BY seq DESC) AS rn
        FROM role_edge WHERE child IS NOT NULL AND parent IS NOT NULL
    ) WHERE rn = 1
),
adj AS (
    SELECT DISTINCT node, neighbour FROM (
        SELECT child AS node, parent AS neighbour FROM edges
        UNION ALL SELECT parent, child FROM edges)
),
walk(role, depth, path) AS (
    SELECT 'Executive Board', 0, ['Executive Board']
    WHERE EXISTS (SELECT 1 FROM adj WHERE node = 'Executive Board')
    UNION ALL
    SELECT a.neighbour, w.depth + 1, list_append(w.path, a.neighbour)
    FROM walk w JOIN adj a ON a.node = w.role
    WHERE NOT list_contains(w.path, a.neighbour) AND w.depth < (SELECT count(*) FROM adj)
),
best AS (SELECT role, min(depth) AS depth FROM walk GROUP BY role)
SELECT w.role, CAST(w.depth AS INTEGER) AS depth, min(w.path) AS path
FROM walk w JOIN best b ON b.role = w.role AND b.depth = w.depth
GROUP BY w.role, w.depth
