-- uses: decoded_insight_log
SELECT key, "offset", "timestamp", match_id, team, insight, match_clock FROM insights
