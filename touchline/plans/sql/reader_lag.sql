-- uses: reader_positions
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset,
       CAST((SELECT count(*) FROM records r WHERE r.topic = p.topic AND r."partition" = p."partition"
              AND r."offset" >= p.position) AS BIGINT) AS lag,
       p.commits, p.last_commit_at
FROM positions p
LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY ALL) e
       USING (topic, "partition")
