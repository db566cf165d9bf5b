-- uses: decoded_match_files
SELECT * FROM current_events
