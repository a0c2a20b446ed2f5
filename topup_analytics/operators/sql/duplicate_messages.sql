-- Values produced at two or more distinct positions, with the first position and the count.
SELECT min_pos.topic AS first_topic, min_pos."partition" AS first_partition, min_pos."offset" AS first_offset, copies
FROM (
    SELECT value, count(*) AS copies,
           min({'partition': "partition", 'offset': "offset", 'topic': topic}) AS min_pos
    FROM (SELECT DISTINCT topic, "partition", "offset", value FROM records)
    WHERE value IS NOT NULL AND value <> ''
    GROUP BY value
) WHERE copies >= 2
