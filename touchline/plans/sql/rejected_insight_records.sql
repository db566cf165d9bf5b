-- uses: decoded_insight_log
SELECT key, "offset", reason FROM decoded WHERE reason IS NOT NULL
