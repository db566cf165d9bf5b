-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT 'shot' AS sink, alert_match_id AS match_id, "partition", "offset",
       printf('[ALERTA | %s | Tempo: %s] Finalização do time ''%s''!', alert_match_id, match_clock, team_name) AS message
FROM typed WHERE "type".name = 'SHOT'
UNION ALL
SELECT 'card', alert_match_id, "partition", "offset",
       printf('[AVISO | %s | Tempo: %s] Cartão aplicado para ''%s''!', alert_match_id, match_clock, team_name)
FROM typed WHERE "type".name = 'CARD'
UNION ALL
SELECT 'score', match_id, "partition", "offset",
       printf('GOOOOOOOOOOOOOOOOL! [%s | Tempo: %s] -- PLACAR: Team A %d x %d Team B', match_id, match_clock,
              count(*) FILTER (WHERE side = 'A') OVER w, count(*) FILTER (WHERE side = 'B') OVER w)
FROM goal_events
WINDOW w AS (PARTITION BY match_id ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT 'insight', match_id, "partition", "offset",
       printf('[INSIGHT | %s | Tempo: %s] %s detectada da equipe: %s!', match_id, match_clock, insight, team)
FROM alerts
