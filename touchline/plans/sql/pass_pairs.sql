-- uses: decoded_raw_log
SELECT match_id, team_name, coalesce("from".name, 'Unknown') AS passer, coalesce("to".name, 'Unknown') AS receiver,
       CAST(count(*) AS BIGINT) AS passes
FROM typed WHERE "type".name = 'PASS'
GROUP BY ALL
