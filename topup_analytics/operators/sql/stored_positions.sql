-- The group's latest stored position per partition.
, stored_pos AS (
    SELECT topic, "partition", next_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                     ORDER BY committed_at DESC, next_offset DESC) AS rn
        FROM offset_commits WHERE group_id = 'rt-monitor')
    WHERE rn = 1
)
