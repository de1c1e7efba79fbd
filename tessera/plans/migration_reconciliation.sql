-- Compared rows and mismatching cells per comparable field pair of the
-- account mapping sheet, after recoding status and industry picklists.
WITH rules AS (
    SELECT src_field, old_value, new_value FROM (
        SELECT src_field, pos, rule.old_value AS old_value, rule.new_value AS new_value,
               row_number() OVER (PARTITION BY src_field, rule.old_value ORDER BY pos DESC) AS rn
        FROM (SELECT trim(src_field) AS src_field, generate_subscripts(picklist, 1) AS pos, unnest(picklist) AS rule
              FROM field_mapping
              WHERE upper(trim(tgt_object)) = 'ACCOUNT' AND upper(trim(action)) = 'KEEP' AND trim(tgt_field) <> '')
    ) WHERE rn = 1
),
src AS (
    SELECT DISTINCT a.src_id, a.account_name,
           CASE WHEN rs.src_field IS NOT NULL THEN rs.new_value ELSE a.status_code END AS status_code,
           CASE WHEN ri.src_field IS NOT NULL THEN ri.new_value ELSE a.industry END AS industry,
           a.rating, a.phone, a.street, a.city, a.postal_code, a.annual_revenue, a.employee_count, a.description
    FROM legacy_account a
    LEFT JOIN rules rs ON rs.src_field = 'status_code' AND rs.old_value IS NOT DISTINCT FROM a.status_code
    LEFT JOIN rules ri ON ri.src_field = 'industry' AND ri.old_value IS NOT DISTINCT FROM a.industry
),
tgt AS (SELECT * FROM migrated_account WHERE loaded_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'),
j AS (SELECT * FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)),
cells AS (
    SELECT 'account_name' AS src_field, 'account_name' AS tgt_field, coalesce(s_v, '') <> coalesce(t_v, '') AS d
      FROM (SELECT account_name AS s_v, account_name_1 AS t_v FROM (SELECT s.account_name, t.account_name AS account_name_1 FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)))
    UNION ALL SELECT 'status_code', 'account_status', coalesce(status_code, '') <> coalesce(account_status, '') FROM j
    UNION ALL SELECT 'industry', 'industry', coalesce(s.industry, '') <> coalesce(t.industry, '')
      FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)
    UNION ALL SELECT 'rating', 'rating', coalesce(s.rating, '') <> coalesce(t.rating, '')
      FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)
    UNION ALL SELECT 'phone', 'phone_number', coalesce(phone, '') <> coalesce(phone_number, '') FROM j
    UNION ALL SELECT 'street', 'billing_street', coalesce(street, '') <> coalesce(billing_street, '') FROM j
    UNION ALL SELECT 'city', 'billing_city', coalesce(city, '') <> coalesce(billing_city, '') FROM j
    UNION ALL SELECT 'postal_code', 'billing_postal_code', coalesce(postal_code, '') <> coalesce(billing_postal_code, '') FROM j
    UNION ALL SELECT 'annual_revenue', 'annual_revenue', s.annual_revenue IS DISTINCT FROM t.annual_revenue
      FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)
    UNION ALL SELECT 'employee_count', 'employees', CAST(employee_count AS DOUBLE) IS DISTINCT FROM employees FROM j
    UNION ALL SELECT 'description', 'description', coalesce(s.description, '') <> coalesce(t.description, '')
      FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)
)
SELECT src_field, tgt_field, count(*) AS compared, sum(CASE WHEN d THEN 1 ELSE 0 END) AS mismatches
FROM cells GROUP BY src_field, tgt_field
