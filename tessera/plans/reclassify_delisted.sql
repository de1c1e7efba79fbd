-- ERP accounts of selected links typed exactly 'National Account'.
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
)
SELECT DISTINCT erp_account_id, 'National Account' AS old_type, 'Commercial' AS new_type
FROM sel WHERE business_type = 'National Account' AND erp_account_id IS NOT NULL
