-- Recode rules per source field; the last listed duplicate of an old value wins.
WITH scope AS (
    SELECT trim(src_field) AS src_field, trim(tgt_field) AS tgt_field, picklist
    FROM field_mapping
    WHERE upper(trim(tgt_object)) = 'ACCOUNT' AND upper(trim(action)) = 'KEEP' AND trim(tgt_field) <> ''
),
rules AS (
    SELECT src_field, tgt_field, generate_subscripts(picklist, 1) AS pos, unnest(picklist) AS rule FROM scope
),
flat AS (
    SELECT src_field, tgt_field, pos, rule.old_value AS old_value, rule.new_value AS new_value FROM rules
)
SELECT src_field, old_value, tgt_field, new_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY src_field, old_value ORDER BY pos DESC, tgt_field DESC) AS rn
    FROM flat
) WHERE rn = 1
