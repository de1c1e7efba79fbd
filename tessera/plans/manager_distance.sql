-- Levels between each selected user's role and the manager's role on the
-- path to the root.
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
best AS (SELECT role, min(depth) AS depth FROM walk GROUP BY role),
paths AS (
    SELECT w.role, min(w.path) AS path
    FROM walk w JOIN best b ON b.role = w.role AND b.depth = w.depth
    GROUP BY w.role
),
sel AS (
    SELECT u.user_id, u.role_name, m.role_name AS manager_role
    FROM crm_user u LEFT JOIN crm_user m ON m.user_id = u.manager_id
    WHERE strpos(lower(u.company), 'security') > 0 OR strpos(lower(u.company), 'crm') > 0
),
d AS (
    SELECT s.*, p.path,
           CASE WHEN p.path IS NOT NULL AND s.manager_role IS NOT NULL
                     AND list_position(list_reverse(p.path), s.manager_role) IS NOT NULL
                THEN list_position(list_reverse(p.path), s.manager_role) - 1 END AS levels
    FROM sel s LEFT JOIN paths p ON p.role = s.role_name
)
SELECT user_id, role_name, manager_role, CAST(levels AS INTEGER) AS levels,
       CASE WHEN path IS NULL THEN 'not in graph' WHEN levels IS NOT NULL THEN 'in tree'
            ELSE 'not in manager tree' END AS status
FROM d
