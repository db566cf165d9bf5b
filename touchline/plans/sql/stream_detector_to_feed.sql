-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT match_id, "partition", "offset", team, match_clock,
       printf('[INSIGHT | %s | Tempo: %s] %s detectada da equipe: %s!', match_id, match_clock, insight, team) AS message
FROM alerts
