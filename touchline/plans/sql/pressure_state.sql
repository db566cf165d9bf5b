-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT match_id, arg_max(left_streak, rn) AS streak, arg_max(state_team, rn) AS team,
       arg_max(anchor_ms, rn) AS anchor_ms, CAST(count(*) FILTER (WHERE alert) AS BIGINT) AS alerts,
       CAST(count(*) AS BIGINT) AS actions
FROM stepped GROUP BY match_id
