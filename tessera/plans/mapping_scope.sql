-- Kept Account fields with a named target field, one row per field pair.
SELECT min(src_object) AS src_object, trim(src_field) AS src_field, trim(tgt_field) AS tgt_field,
       min(src_data_type) AS src_data_type, min(tgt_data_type) AS tgt_data_type, min(in_layout) AS in_layout,
       CAST(min(coalesce(len(picklist), 0)) AS INTEGER) AS n_recodes
FROM field_mapping
WHERE upper(trim(tgt_object)) = 'ACCOUNT' AND upper(trim(action)) = 'KEEP' AND trim(tgt_field) <> ''
GROUP BY trim(src_field), trim(tgt_field)
