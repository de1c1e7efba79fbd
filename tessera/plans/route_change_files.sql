-- Route of each queue file: its own mode column, a direct or reset name, or rejected.
WITH f AS (
    SELECT file_name, min(arrived_at) AS arrived_at,
           max(CASE WHEN line_no = 0 THEN line END) AS header,
           count(CASE WHEN line_no >= 1 AND trim(line) <> '' THEN 1 END) AS n_rows
    FROM (SELECT DISTINCT folder, file_name, line_no, line, arrived_at FROM inbox_line WHERE folder = 'queue')
    GROUP BY file_name
)
SELECT file_name, arrived_at,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN trim(header) = 'location_id,owner_id,mode' THEN 'by_column'
            WHEN strpos(file_name, 'assoc_loc') > 0 OR strpos(file_name, 'SFDC') > 0 THEN 'direct'
            WHEN strpos(file_name, 'reset') > 0 THEN 'reset'
            ELSE 'rejected' END AS route,
       n_rows
FROM f
