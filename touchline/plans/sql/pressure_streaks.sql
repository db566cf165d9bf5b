-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT match_id, "partition", "offset", in_zone, reached AS streak, alert FROM stepped
