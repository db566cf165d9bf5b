-- uses: decoded_raw_log pressure_walk now=(epoch_us("timestamp")//1000) keep=true window=10000
SELECT * FROM alerts
