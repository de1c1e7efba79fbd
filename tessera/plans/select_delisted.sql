-- Links with a listed national number, or of the busiest owner's locations
-- whose names contain 'bank' or 'credit union' in any case.
WITH mgr AS (
    SELECT owner_id FROM acct_location WHERE owner_id IS NOT NULL
    GROUP BY owner_id ORDER BY count(*) DESC, owner_id LIMIT 1
),
mine AS (
    SELECT DISTINCT location_id FROM acct_location
    WHERE owner_id = (SELECT owner_id FROM mgr)
      AND (strpos(lower(name), 'bank') > 0 OR strpos(lower(name), 'credit union') > 0)
),
nums AS (SELECT 'NAN-' || lpad(CAST(range AS VARCHAR), 5, '0') AS n FROM range(1, 51))
SELECT l.link_id, l.location_id, l.account_id, l.erp_account_id, l.postal_code, l.business_type, l.national_number,
       coalesce(trim(l.national_number) IN (SELECT n FROM nums), false) AS by_number,
       m.location_id IS NOT NULL AS by_name
FROM erp_link l LEFT JOIN mine m ON m.location_id = l.location_id
WHERE coalesce(trim(l.national_number) IN (SELECT n FROM nums), false) OR m.location_id IS NOT NULL
