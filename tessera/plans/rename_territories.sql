-- Territory table with the renumbered names of misnamed districts.
WITH s AS (
    SELECT territory_id, district, name,
           split_part(name, '-', 1) AS town,
           substr(name, strpos(name, '-') + 1) AS code
    FROM territory
    WHERE lower(object_scope) = 'account location;lead' AND district IS NOT NULL AND strpos(name, '-') > 0
),
bad AS (SELECT DISTINCT district FROM s WHERE town <> district),
m AS (
    SELECT territory_id, s.district, name, town, code,
           CASE WHEN regexp_full_match(code, 'CC[0-9]+') THEN TRY_CAST(substr(code, 3) AS INTEGER) END AS number
    FROM s JOIN bad USING (district)
    WHERE code NOT IN ('Vacant', 'CCNO')
),
towns AS (
    SELECT district, town, min(number) AS town_min, count(number) AS town_count
    FROM m GROUP BY district, town
),
ranked AS (
    SELECT district, town,
           row_number() OVER (PARTITION BY district ORDER BY town_min ASC NULLS LAST, town_count DESC, town) AS town_rank
    FROM towns
),
numbered AS (
    SELECT m.*, r.town_rank,
           CASE WHEN number IS NOT NULL THEN
               row_number() OVER (PARTITION BY m.district, number IS NULL ORDER BY r.town_rank, number, territory_id)
           END AS new_number
    FROM m JOIN ranked r USING (district, town)
),
renamed AS (
    SELECT territory_id,
           CASE WHEN new_number IS NULL THEN district || '-' || code
                ELSE district || '-CC' || lpad(CAST(new_number AS VARCHAR),
                                               CAST(greatest(2, length(CAST(new_number AS VARCHAR))) AS INTEGER), '0')
           END AS new_name
    FROM numbered
)
SELECT t.territory_id, coalesce(r.new_name, t.name) AS name, t.district, t.object_scope, t.business_unit, t.owner_id,
       t.area, t.area_code, t.channel, t.country, t.local_market, t.local_market_code, t.global_region, t.modified_at
FROM territory t LEFT JOIN renamed r ON r.territory_id = t.territory_id
