-- Which source accounts arrived once, several times or never.
WITH ids AS (SELECT DISTINCT src_id FROM legacy_account),
places AS (
    SELECT lower(trim(account_name, E' \t\n\r\x0b\x0c')) AS name, lower(trim(city, E' \t\n\r\x0b\x0c')) AS city, min(src_id) AS src_id
    FROM legacy_account GROUP BY ALL HAVING count(DISTINCT src_id) = 1
),
links AS (
    SELECT m.acct_id, coalesce(e.src_id, t.src_id, p.src_id) AS src_id, e.src_id IS NULL AS relinked
    FROM migrated_account m
    LEFT JOIN ids e ON CAST(e.src_id AS VARCHAR) = m.legacy_id
    LEFT JOIN ids t ON CAST(t.src_id AS VARCHAR) = trim(m.legacy_id, E' \t\n\r\x0b\x0c')
    LEFT JOIN places p ON p.name = lower(trim(m.account_name, E' \t\n\r\x0b\x0c')) AND p.city = lower(trim(m.billing_city, E' \t\n\r\x0b\x0c'))
)
SELECT src_id, CASE count(acct_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'migrated' ELSE 'repeated' END AS status,
       coalesce(list(acct_id ORDER BY acct_id) FILTER (WHERE acct_id IS NOT NULL), []) AS acct_ids, coalesce(bool_or(relinked), false) AS relinked
FROM ids LEFT JOIN links USING (src_id) GROUP BY src_id
