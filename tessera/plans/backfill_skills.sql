-- Missing skill rows of requested territories, owned by the first valid request's employee.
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
sk AS (
    SELECT file_name, line_no, arrived_at, v[1] AS territory, v[2] AS employee, v[3] AS skills, v[4] AS except_skills
    FROM t WHERE v[1] IS NOT NULL
),
terr AS (
    SELECT lower(trim(name)) AS lname, min(territory_id) AS territory_id FROM territory
    WHERE name IS NOT NULL GROUP BY lower(trim(name))
),
users AS (SELECT DISTINCT user_id FROM crm_user),
p AS (
    SELECT sk.*, tr.territory_id, u.user_id,
           list_transform(string_split(skills, ','), lambda e: TRY_CAST(trim(e) AS INTEGER)) AS listed,
           list_transform(string_split(except_skills, ','), lambda e: TRY_CAST(trim(e) AS INTEGER)) AS exc
    FROM sk
    LEFT JOIN terr tr ON tr.lname = lower(sk.territory)
    LEFT JOIN users u ON u.user_id = sk.employee
),
codes AS (
    SELECT file_name, line_no, arrived_at, territory_id, employee AS employee_id,
           CASE WHEN upper(skills) = 'ALL' THEN
                    CASE WHEN exc IS NOT NULL AND list_bool_and(list_transform(exc, lambda x: x IS NOT NULL))
                         THEN list_filter(range(1, 10), lambda c: NOT list_contains(exc, c))
                         ELSE range(1, 10) END
                WHEN skills = '10' THEN NULL
                WHEN skills IS NOT NULL
                     AND list_bool_and(list_transform(listed, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 9))
                     THEN list_distinct(listed)
           END AS codes
    FROM p WHERE territory_id IS NOT NULL AND user_id IS NOT NULL
),
expanded AS (
    SELECT file_name, line_no, arrived_at, territory_id, employee_id, CAST(unnest(codes) AS INTEGER) AS skill_code
    FROM codes WHERE codes IS NOT NULL
),
firsts AS (
    SELECT territory_id, employee_id AS owner_id FROM (
        SELECT territory_id, employee_id,
               row_number() OVER (PARTITION BY territory_id ORDER BY arrived_at, file_name, line_no) AS rn
        FROM codes WHERE codes IS NOT NULL
    ) WHERE rn = 1
),
ids AS (SELECT skill_code, min(skill_id) AS skill_id FROM skill_map WHERE skill_code IS NOT NULL GROUP BY skill_code),
wanted AS (SELECT f.territory_id, f.owner_id, CAST(unnest(range(1, 10)) AS INTEGER) AS skill_code FROM firsts f)
SELECT w.territory_id, w.skill_code, i.skill_id, w.owner_id, 'Active' AS status
FROM wanted w LEFT JOIN ids i ON i.skill_code = w.skill_code
WHERE NOT EXISTS (SELECT 1 FROM skill_map s WHERE s.territory_id = w.territory_id AND s.skill_code = w.skill_code)
