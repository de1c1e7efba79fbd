-- acct_location with the realigned owners applied.
WITH needles AS (
    SELECT DISTINCT territory_id, trim(postal_code) AS needle
    FROM postal_map
    WHERE territory_id IS NOT NULL AND trim(postal_code) <> ''
),
matched AS (
    SELECT DISTINCT n.territory_id, l.location_id, l.link_id, l.business_type
    FROM erp_link l
    JOIN needles n ON strpos(l.postal_code, n.needle) > 0
    WHERE l.location_id IS NOT NULL AND l.postal_code IS NOT NULL
),
pairs AS (
    SELECT territory_id, location_id
    FROM matched
    GROUP BY territory_id, location_id
    HAVING bool_and(coalesce(strpos(business_type, 'Commercial') > 0, false))
),
eligible AS (
    SELECT p.territory_id, p.location_id, a.owner_id,
           CASE a.vertical WHEN 'Banking' THEN 6 WHEN 'Education' THEN 7
                           WHEN 'Government' THEN 8 ELSE 9 END AS skill_code
    FROM pairs p JOIN acct_location a ON a.location_id = p.location_id
    WHERE a.owner_id IS NOT NULL
),
owners AS (
    SELECT territory_id, skill_code, owner_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY territory_id, skill_code
                                     ORDER BY modified_at DESC NULLS LAST, mapping_id DESC NULLS LAST) AS rn
        FROM skill_map
        WHERE strpos(lower(object_scope), 'account location') > 0
    ) WHERE rn = 1
),
routed AS (
    SELECT e.location_id, e.territory_id, e.skill_code,
           e.owner_id AS old_owner_id, o.owner_id AS new_owner_id,
           row_number() OVER (PARTITION BY e.location_id ORDER BY e.territory_id) AS rn
    FROM eligible e
    JOIN owners o ON o.territory_id = e.territory_id AND o.skill_code = e.skill_code
    WHERE o.owner_id IS NOT NULL
),
changes AS (SELECT location_id, new_owner_id FROM routed WHERE rn = 1 AND new_owner_id <> old_owner_id)
SELECT a.location_id, a.name, a.postal_code,
       CASE WHEN c.location_id IS NOT NULL THEN c.new_owner_id ELSE a.owner_id END AS owner_id,
       a.vertical, a.sub_vertical, a.account_id, a.modified_at
FROM acct_location a LEFT JOIN changes c ON c.location_id = a.location_id
