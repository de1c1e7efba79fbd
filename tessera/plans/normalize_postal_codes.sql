-- Five-digit and base forms of every stored postal code.
WITH raw AS (
    SELECT 'postal_map' AS source, mapping_id AS record_id, postal_code AS raw FROM postal_map
    UNION ALL SELECT 'acct_location', location_id, postal_code FROM acct_location
    UNION ALL SELECT 'erp_link', link_id, postal_code FROM erp_link
),
t AS (
    SELECT *, nullif(trim(raw), '') AS tz, nullif(split_part(trim(raw), '-', 1), '') AS tb FROM raw
)
SELECT source, record_id, raw,
       CASE WHEN length(tz) < 5 THEN lpad(tz, 5, '0') ELSE tz END AS zip5,
       CASE WHEN tz IS NULL THEN NULL WHEN length(tb) < 5 THEN lpad(coalesce(tb, ''), 5, '0') ELSE tb END AS base_zip,
       coalesce(regexp_full_match(trim(raw), '[0-9]{5}(-[0-9]{4})?'), false) AS well_formed
FROM t
