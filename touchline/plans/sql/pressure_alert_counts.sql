-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT match_id, team, CAST(count(*) AS BIGINT) AS alerts,
       arg_min(match_clock, ("offset", "partition")) AS first_clock,
       arg_max(match_clock, ("offset", "partition")) AS last_clock
FROM alerts GROUP BY match_id, team
