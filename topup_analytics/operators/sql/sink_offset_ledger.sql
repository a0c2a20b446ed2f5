-- Next offset per partition: end of the log where the log has the partition, else the stored position.
SELECT 'rt-monitor' AS group_id, COALESCE(l.topic, s.topic) AS topic, COALESCE(l."partition", s."partition") AS "partition",
       COALESCE(l.next_offset, s.next_offset) AS next_offset
FROM (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM topup_log GROUP BY 1, 2) l
FULL JOIN stored_pos s ON l.topic = s.topic AND l."partition" = s."partition"
