-- uses: reader_positions
SELECT g.group_id, r.topic, r."partition", r."offset"
FROM records r
JOIN (SELECT DISTINCT group_id, topic FROM reader_commits) g USING (topic)
LEFT JOIN positions p ON p.group_id = g.group_id AND p.topic = r.topic AND p."partition" = r."partition"
WHERE p.position IS NULL OR r."offset" >= p.position
