-- Locations without a routed owner, with the first rule that stops them.
WITH needles AS (
    SELECT DISTINCT territory_id, trim(postal_code) AS needle
    FROM postal_map
    WHERE territory_id IS NOT NULL AND trim(postal_code) <> ''
),
pairs AS (
    SELECT l.location_id, n.territory_id, bool_and(coalesce(strpos(l.business_type, 'Commercial') > 0, false)) AS commercial
    FROM erp_link l JOIN needles n ON strpos(l.postal_code, n.needle) > 0
    GROUP BY ALL
),
owners AS (
    SELECT territory_id, skill_code, arg_max(coalesce(owner_id, ''), (modified_at, mapping_id)) AS owner_id
    FROM skill_map WHERE strpos(lower(object_scope), 'account location') > 0
    GROUP BY ALL
),
states AS (
    SELECT a.location_id, a.owner_id,
           EXISTS (SELECT 1 FROM erp_link l WHERE l.location_id = a.location_id) AS linked,
           coalesce(list(DISTINCT p.territory_id ORDER BY p.territory_id) FILTER (WHERE p.territory_id IS NOT NULL), []) AS territory_ids,
           coalesce(bool_or(p.commercial), false) AS eligible,
           coalesce(bool_or(p.commercial AND o.owner_id <> ''), false) AS routed
    FROM acct_location a
    LEFT JOIN pairs p ON p.location_id = a.location_id
    LEFT JOIN owners o ON o.territory_id = p.territory_id AND o.skill_code = CASE a.vertical
        WHEN 'Banking' THEN 6 WHEN 'Education' THEN 7 WHEN 'Government' THEN 8 ELSE 9 END
    GROUP BY a.location_id, a.owner_id
)
SELECT location_id, owner_id,
       CASE WHEN owner_id IS NULL THEN 'no owner' WHEN NOT linked THEN 'no link' WHEN len(territory_ids) = 0 THEN 'no territory'
            WHEN NOT eligible THEN 'not commercial' ELSE 'no skill owner' END AS reason,
       territory_ids
FROM states
WHERE owner_id IS NULL OR NOT routed
