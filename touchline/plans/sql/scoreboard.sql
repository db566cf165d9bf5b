-- uses: decoded_raw_log
SELECT t.match_id, 'Team A' AS team_a,
       CAST(count(*) FILTER (WHERE g.side = 'A') AS BIGINT) AS goals_a,
       CAST(count(*) FILTER (WHERE g.side = 'B') AS BIGINT) AS goals_b, 'Team B' AS team_b
FROM typed t LEFT JOIN goal_events g USING ("partition", "offset")
GROUP BY t.match_id
