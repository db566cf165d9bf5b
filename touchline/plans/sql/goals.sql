-- uses: decoded_raw_log
SELECT match_id, "partition", "offset", side, match_clock FROM goal_events
