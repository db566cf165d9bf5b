-- uses: decoded_match_files
SELECT file_name, match_id, 'Team A' AS team_a, CAST(count(*) FILTER (WHERE is_goal AND side = 'A') AS BIGINT) AS goals_a,
       CAST(count(*) FILTER (WHERE is_goal AND side = 'B') AS BIGINT) AS goals_b, 'Team B' AS team_b
FROM doc_events WHERE "type" IS NOT NULL GROUP BY file_name, match_id
