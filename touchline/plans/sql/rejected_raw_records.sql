-- uses: decoded_raw_log
SELECT key, "partition", "offset", reason FROM decoded WHERE reason IS NOT NULL
