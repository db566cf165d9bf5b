-- uses: decoded_raw_log
SELECT key, "partition", "offset", "timestamp", "index", team, "type", subtypes, "start", "end", period, "from", "to"
FROM decoded WHERE reason IS NULL
