-- Skill and zip requests of the request sheets; cells split on commas
-- outside double quotes, trimmed, empty cells null.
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
)
SELECT 'skill' AS kind, file_name, line_no, arrived_at, v[1] AS territory, v[2] AS employee, v[3] AS skills,
       v[4] AS except_skills, NULL AS zip, NULL AS town
FROM t WHERE v[1] IS NOT NULL
UNION ALL
SELECT 'zip', file_name, line_no, arrived_at, NULL, NULL, NULL, NULL, v[9], v[10]
FROM t WHERE v[9] IS NOT NULL AND v[10] IS NOT NULL
