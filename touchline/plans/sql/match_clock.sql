-- uses: decoded_raw_log
SELECT "partition", "offset", match_clock FROM events WHERE NOT null_event
