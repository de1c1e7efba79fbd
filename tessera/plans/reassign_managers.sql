-- Last valid manager-code request per territory, against its current owner.
WITH l AS (
    SELECT DISTINCT file_name, line_no, line, arrived_at FROM inbox_line
    WHERE folder = 'requests' AND line_no >= 1 AND line IS NOT NULL
),
c AS (
    SELECT file_name, line_no, arrived_at, regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1) AS raw FROM l
),
t AS (
    SELECT file_name, line_no, arrived_at,
           list_transform(raw, lambda x: nullif(trim(CASE WHEN x LIKE '"%"' THEN substr(x, 2, length(x) - 2) ELSE x END), ''))
               AS v
    FROM c
),
terr AS (
    SELECT lower(trim(name)) AS lname, min(territory_id) AS territory_id FROM territory
    WHERE name IS NOT NULL GROUP BY lower(trim(name))
),
m AS (
    SELECT tr.territory_id, t.v[2] AS employee, t.file_name, t.line_no, t.arrived_at,
           row_number() OVER (PARTITION BY tr.territory_id ORDER BY t.arrived_at DESC, t.file_name DESC, t.line_no DESC) AS rn
    FROM t
    JOIN terr tr ON tr.lname = lower(t.v[1])
    JOIN (SELECT DISTINCT user_id FROM crm_user) u ON u.user_id = t.v[2]
    WHERE t.v[1] IS NOT NULL AND t.v[3] = '10'
)
SELECT m.territory_id, te.owner_id AS old_owner_id, m.employee AS new_owner_id, m.file_name, m.line_no,
       te.owner_id IS DISTINCT FROM m.employee AS changed
FROM m LEFT JOIN territory te ON te.territory_id = m.territory_id
WHERE m.rn = 1
