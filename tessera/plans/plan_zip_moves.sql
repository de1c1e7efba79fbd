-- Mappings that the last request per zip moves to another territory.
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
zr AS (
    SELECT file_name, line_no, arrived_at, v[10] AS town,
           CASE WHEN length(v[9]) < 5 THEN lpad(v[9], 5, '0') ELSE v[9] END AS zip5
    FROM t WHERE v[9] IS NOT NULL AND v[10] IS NOT NULL
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY zip5 ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
        FROM zr
    ) WHERE rn = 1
),
maps AS (
    SELECT p.mapping_id, trim(p.postal_code) AS code, p.territory_id, te.name
    FROM postal_map p JOIN territory te ON te.territory_id = p.territory_id
    WHERE coalesce(p.business_unit <> 'Fire', true) AND lower(te.object_scope) = 'account location;lead'
),
terr AS (
    SELECT lower(trim(name)) AS lname, min(territory_id) AS territory_id FROM territory
    WHERE name IS NOT NULL GROUP BY lower(trim(name))
)
SELECT m.mapping_id, m.code AS postal_code, m.territory_id AS from_territory_id, m.name AS from_name,
       l.town AS to_name, tr.territory_id AS to_territory_id, l.file_name, l.line_no
FROM last l
JOIN maps m ON m.code = l.zip5
LEFT JOIN terr tr ON tr.lname = lower(l.town)
WHERE trim(m.name) IS DISTINCT FROM l.town
