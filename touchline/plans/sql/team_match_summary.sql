-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT t.match_id, t.team_name,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE t."type".name = 'PASS') AS BIGINT) AS passes,
       CAST(count(*) FILTER (WHERE t."type".name = 'SHOT') AS BIGINT) AS shots,
       CAST(count(*) FILTER (WHERE g."offset" IS NOT NULL) AS BIGINT) AS goals,
       CAST(count(*) FILTER (WHERE t."type".name = 'CARD') AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE a."offset" IS NOT NULL) AS BIGINT) AS on_ball,
       CAST(count(*) FILTER (WHERE a.in_zone) AS BIGINT) AS in_zone,
       CAST(coalesce(max(al.n), 0) AS BIGINT) AS alerts
FROM typed t
LEFT JOIN goal_events g USING ("partition", "offset")
LEFT JOIN actions a USING ("partition", "offset")
LEFT JOIN (SELECT match_id, team, count(*) AS n FROM alerts GROUP BY ALL) al
       ON al.match_id = t.match_id AND al.team = t.team_name
GROUP BY t.match_id, t.team_name
