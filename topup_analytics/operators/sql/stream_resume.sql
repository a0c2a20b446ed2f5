-- Records at or after each committed partition's stored position.
SELECT DISTINCT r.topic, r."partition", r."offset", r.value
FROM records r JOIN stored_pos s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.next_offset
