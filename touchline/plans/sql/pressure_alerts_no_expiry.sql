-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=9223372036854775000
SELECT * FROM alerts
