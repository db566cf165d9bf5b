-- uses: decoded_raw_log
SELECT match_id, "partition", "offset", team_name, period, x, in_zone FROM actions
