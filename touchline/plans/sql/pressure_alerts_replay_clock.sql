-- uses: decoded_raw_log pressure_walk now=pos*23 keep=true window=10000
SELECT * FROM alerts
