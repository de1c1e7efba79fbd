-- Eligible (territory, location) pairs: owner set, at least one link whose
-- postal code contains one of the territory's trimmed codes, and every such
-- link of a type containing 'Commercial' (null fails).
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
    SELECT territory_id, location_id, count(DISTINCT link_id) AS n_links,
           bool_and(coalesce(strpos(business_type, 'Commercial') > 0, false)) AS ok
    FROM matched
    GROUP BY territory_id, location_id
)
SELECT p.territory_id, p.location_id, a.owner_id, a.vertical, p.n_links
FROM pairs p
JOIN acct_location a ON a.location_id = p.location_id
WHERE p.ok AND a.owner_id IS NOT NULL
