-- uses: decoded_raw_log
SELECT alert_match_id AS match_id, "partition", "offset", team_name AS team, match_clock,
       printf('[AVISO | %s | Tempo: %s] Cartão aplicado para ''%s''!', alert_match_id, match_clock, team_name) AS message
FROM typed WHERE "type".name = 'CARD'
