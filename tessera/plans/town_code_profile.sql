-- Numbers per town of each misnamed district, with towns ranked.
WITH s AS (
    SELECT territory_id, district, name,
           split_part(name, '-', 1) AS town,
           substr(name, strpos(name, '-') + 1) AS code
    FROM territory
    WHERE lower(object_scope) = 'account location;lead' AND district IS NOT NULL AND strpos(name, '-') > 0
),
bad AS (SELECT DISTINCT district FROM s WHERE town <> district),
m AS (
    SELECT s.district, town,
           CASE WHEN regexp_full_match(code, 'CC[0-9]+') THEN TRY_CAST(substr(code, 3) AS INTEGER) END AS number
    FROM s JOIN bad USING (district)
    WHERE code NOT IN ('Vacant', 'CCNO')
),
towns AS (
    SELECT district, town, list_sort(list(number) FILTER (WHERE number IS NOT NULL)) AS numbers,
           min(number) AS town_min, count(number) AS town_count
    FROM m GROUP BY district, town
)
SELECT district, town, coalesce(numbers, []) AS numbers, town_min, town_count,
       CAST(row_number() OVER (PARTITION BY district ORDER BY town_min ASC NULLS LAST, town_count DESC, town) AS INTEGER)
           AS town_rank,
       count(*) OVER (PARTITION BY district) > 1 AS multi_town
FROM towns
