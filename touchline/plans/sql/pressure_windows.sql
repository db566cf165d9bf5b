-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT match_id, "partition", "offset", team_name, now_ms, anchor_ms, window_partition, window_offset
FROM stepped WHERE in_zone
