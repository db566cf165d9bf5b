-- uses: decoded_raw_log
SELECT key, "partition", "offset", reason, value FROM decoded WHERE reason IS NOT NULL
