-- uses: decoded_insight_log
SELECT match_id, team, insight, CAST(count(*) AS BIGINT) AS insights, min("timestamp") AS first_at,
       max("timestamp") AS last_at
FROM insights GROUP BY ALL
