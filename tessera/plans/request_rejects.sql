-- Request lines that cannot be carried out, with the first reason.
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
users AS (SELECT DISTINCT user_id FROM crm_user),
sk AS (
    SELECT t.file_name, t.line_no, t.v[1] AS territory, t.v[2] AS employee, t.v[3] AS skills,
           tr.territory_id, u.user_id,
           list_transform(string_split(t.v[3], ','), lambda e: TRY_CAST(trim(e) AS INTEGER)) AS listed
    FROM t LEFT JOIN terr tr ON tr.lname = lower(t.v[1]) LEFT JOIN users u ON u.user_id = t.v[2]
    WHERE t.v[1] IS NOT NULL
),
codes AS (
    SELECT DISTINCT trim(p.postal_code) AS code
    FROM postal_map p JOIN territory te ON te.territory_id = p.territory_id
    WHERE coalesce(p.business_unit <> 'Fire', true) AND lower(te.object_scope) = 'account location;lead'
),
zr AS (
    SELECT file_name, line_no, v[9] AS zip, v[10] AS town,
           CASE WHEN length(v[9]) < 5 THEN lpad(v[9], 5, '0') ELSE v[9] END AS zip5
    FROM t WHERE v[9] IS NOT NULL AND v[10] IS NOT NULL
)
SELECT 'skill' AS kind, file_name, line_no,
       CASE WHEN territory_id IS NULL THEN 'unknown territory'
            WHEN user_id IS NULL THEN 'unknown employee'
            ELSE 'bad skill code' END AS reason,
       territory, employee, skills, NULL AS zip, NULL AS town
FROM sk
WHERE territory_id IS NULL OR user_id IS NULL
   OR NOT (coalesce(upper(skills) = 'ALL', false) OR coalesce(skills = '10', false)
           OR coalesce(list_bool_and(list_transform(listed, lambda x: x IS NOT NULL AND x BETWEEN 1 AND 9)), false))
UNION ALL
SELECT 'zip', file_name, line_no, 'unknown zip', NULL, NULL, NULL, zip, town
FROM zr WHERE zip5 NOT IN (SELECT code FROM codes WHERE code IS NOT NULL)
