-- The source record of every migrated account whose legacy id is lost or damaged.
WITH ids AS (SELECT DISTINCT src_id FROM legacy_account),
lost AS (
    SELECT * FROM migrated_account m
    WHERE NOT EXISTS (SELECT 1 FROM ids WHERE CAST(src_id AS VARCHAR) = m.legacy_id)
),
found AS (
    SELECT acct_id, legacy_id,
           (SELECT src_id FROM ids WHERE CAST(src_id AS VARCHAR) = trim(lost.legacy_id, E' \t\n\r\x0b\x0c')) AS trimmed_id,
           (SELECT list(DISTINCT src_id) FROM legacy_account l
            WHERE lower(trim(l.account_name, E' \t\n\r\x0b\x0c')) = lower(trim(lost.account_name, E' \t\n\r\x0b\x0c'))
              AND lower(trim(l.city, E' \t\n\r\x0b\x0c')) = lower(trim(lost.billing_city, E' \t\n\r\x0b\x0c'))) AS same
    FROM lost
)
SELECT acct_id, legacy_id,
       CASE WHEN trimmed_id IS NOT NULL THEN 'trimmed' WHEN len(same) = 1 THEN 'matched'
            WHEN len(same) > 1 THEN 'ambiguous' ELSE 'unknown' END AS method,
       CASE WHEN trimmed_id IS NOT NULL THEN trimmed_id WHEN len(same) = 1 THEN same[1] END AS src_id
FROM found
