-- In-scope territories of districts where some town code differs from the district.
WITH s AS (
    SELECT territory_id, district, name,
           split_part(name, '-', 1) AS town,
           substr(name, strpos(name, '-') + 1) AS code
    FROM territory
    WHERE lower(object_scope) = 'account location;lead' AND district IS NOT NULL AND strpos(name, '-') > 0
),
bad AS (SELECT DISTINCT district FROM s WHERE town <> district)
SELECT territory_id, s.district, name, town, code,
       CASE WHEN regexp_full_match(code, 'CC[0-9]+') THEN TRY_CAST(substr(code, 3) AS INTEGER) END AS number
FROM s JOIN bad USING (district)
WHERE code NOT IN ('Vacant', 'CCNO')
