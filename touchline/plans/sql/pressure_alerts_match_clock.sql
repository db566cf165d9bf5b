-- uses: decoded_raw_log pressure_walk now=trunc(start_time*1000)::BIGINT keep=start_time~IS~NOT~NULL~AND~NOT~isnan(start_time) window=10000
SELECT * FROM alerts
