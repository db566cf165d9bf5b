-- uses: decoded_raw_log
SELECT "partition", "offset", match_id, alert_match_id, team_name, team.id AS team_id, "type".name AS type_name
FROM typed
