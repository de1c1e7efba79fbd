-- Delisting report: territory rep of each selected link's base postal code,
-- whether its ERP account is reclassified, and team rows removed.
WITH mgr AS (
    SELECT owner_id FROM acct_location WHERE owner_id IS NOT NULL
    GROUP BY owner_id ORDER BY count(*) DESC, owner_id LIMIT 1
),
mine AS (
    SELECT DISTINCT location_id FROM acct_location
    WHERE owner_id = (SELECT owner_id FROM mgr)
      AND (strpos(lower(name), 'bank') > 0 OR strpos(lower(name), 'credit union') > 0)
),
nums AS (SELECT 'NAN-' || lpad(CAST(range AS VARCHAR), 5, '0') AS n FROM range(1, 51)),
sel AS (
    SELECT l.* FROM erp_link l LEFT JOIN mine m ON m.location_id = l.location_id
    WHERE coalesce(trim(l.national_number) IN (SELECT n FROM nums), false) OR m.location_id IS NOT NULL
),
loc AS (
    SELECT location_id,
           CASE WHEN nullif(trim(postal_code), '') IS NULL THEN NULL
                WHEN length(split_part(trim(postal_code), '-', 1)) < 5
                     THEN lpad(split_part(trim(postal_code), '-', 1), 5, '0')
                ELSE split_part(trim(postal_code), '-', 1) END AS base_zip
    FROM acct_location
),
code_terr AS (
    SELECT trim(p.postal_code) AS code, min(p.territory_id) AS territory_id
    FROM postal_map p JOIN territory t ON t.territory_id = p.territory_id
    WHERE coalesce(p.business_unit <> 'Fire', true) AND lower(t.object_scope) = 'account location;lead'
    GROUP BY trim(p.postal_code)
),
reps AS (
    SELECT territory_id, owner_id FROM (
        SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY modified_at DESC, mapping_id DESC) AS rn
        FROM skill_map WHERE skill_code = 9 AND strpos(lower(object_scope), 'account location') > 0
    ) WHERE rn = 1
),
recl AS (SELECT DISTINCT erp_account_id FROM sel WHERE business_type = 'National Account' AND erp_account_id IS NOT NULL),
removed AS (
    SELECT account_id, count(*) AS n FROM account_team
    WHERE user_id = (SELECT owner_id FROM mgr) AND account_id IN (SELECT account_id FROM sel WHERE account_id IS NOT NULL)
    GROUP BY account_id
)
SELECT s.link_id, s.location_id, loc.base_zip, ct.territory_id, r.owner_id AS rep_owner_id,
       s.erp_account_id IN (SELECT erp_account_id FROM recl) IS TRUE AS reclassified,
       coalesce(rm.n, 0) AS team_rows_removed
FROM sel s
LEFT JOIN loc ON loc.location_id = s.location_id
LEFT JOIN code_terr ct ON ct.code = loc.base_zip
LEFT JOIN reps r ON r.territory_id = ct.territory_id
LEFT JOIN removed rm ON rm.account_id = s.account_id
