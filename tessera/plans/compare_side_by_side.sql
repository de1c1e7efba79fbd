-- Recoded legacy records joined to CRM records loaded after the cut-off,
-- paired fields side by side, for the account mapping sheet.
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
tgt AS (SELECT * FROM migrated_account WHERE loaded_at > TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT s.src_id, t.acct_id,
       s.account_name AS src_account_name, t.account_name AS tgt_account_name,
       s.status_code AS src_status_code, t.account_status AS tgt_account_status,
       s.industry AS src_industry, t.industry AS tgt_industry,
       s.rating AS src_rating, t.rating AS tgt_rating,
       s.phone AS src_phone, t.phone_number AS tgt_phone_number,
       s.street AS src_street, t.billing_street AS tgt_billing_street,
       s.city AS src_city, t.billing_city AS tgt_billing_city,
       s.postal_code AS src_postal_code, t.billing_postal_code AS tgt_billing_postal_code,
       s.annual_revenue AS src_annual_revenue, t.annual_revenue AS tgt_annual_revenue,
       s.employee_count AS src_employee_count, t.employees AS tgt_employees,
       s.description AS src_description, t.description AS tgt_description
FROM src s JOIN tgt t ON t.legacy_id = CAST(s.src_id AS VARCHAR)
