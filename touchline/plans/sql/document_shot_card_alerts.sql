-- uses: decoded_match_files
SELECT file_name, seq, CASE WHEN "type".name = 'SHOT' THEN 'shot' ELSE 'card' END AS kind, match_id,
       team_name AS team, match_clock,
       CASE WHEN "type".name = 'SHOT' THEN printf('[ALERTA | %s | Tempo: %s] Finalização do time ''%s''!', match_id, match_clock, team_name)
            ELSE printf('[AVISO | %s | Tempo: %s] Cartão aplicado para ''%s''!', match_id, match_clock, team_name) END AS message
FROM doc_events WHERE "type".name IN ('SHOT', 'CARD')
