-- uses: decoded_raw_log
SELECT alert_match_id AS match_id, "partition", "offset", team_name AS team, match_clock,
       printf('[ALERTA | %s | Tempo: %s] Finalização do time ''%s''!', alert_match_id, match_clock, team_name) AS message
FROM typed WHERE "type".name = 'SHOT'
