-- Each child's parent from its last complete sheet row.
SELECT child, parent, seq FROM (
    SELECT child, parent, seq, row_number() OVER (PARTITION BY child ORDER BY seq DESC) AS rn
    FROM role_edge WHERE child IS NOT NULL AND parent IS NOT NULL
) WHERE rn = 1
