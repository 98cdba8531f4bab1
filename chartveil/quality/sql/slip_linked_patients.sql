WITH RECURSIVE billed AS (
    SELECT DISTINCT charge_slip_number, int_pat_id
    FROM tdl_tran
    WHERE charge_slip_number <> '' AND int_pat_id <> ''
),
anchored AS (
    SELECT DISTINCT int_pat_id, min(int_pat_id) OVER (PARTITION BY charge_slip_number) AS anchor
    FROM billed
),
links (here, there) AS (
    SELECT int_pat_id, anchor FROM anchored UNION SELECT anchor, int_pat_id FROM anchored
),
reached (pat_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) >= here
    UNION
    SELECT there, origin FROM reached JOIN links ON here = pat_id WHERE origin < there
)
SELECT pat_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT pat_id, min(origin) AS group_id FROM reached GROUP BY pat_id)
QUALIFY group_size > 1
