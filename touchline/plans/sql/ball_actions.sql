-- uses: decoded_raw_log
SELECT match_id, "partition", "offset", "timestamp", team_name, type_name, period, x FROM actions
