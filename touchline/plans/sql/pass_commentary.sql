-- uses: decoded_raw_log
SELECT match_id, "partition", "offset", coalesce("from".name, 'Unknown') AS passer,
       coalesce("to".name, 'Unknown') AS receiver, match_clock,
       printf('%s Jogador %s tocou a bola para %s', match_clock, coalesce("from".name, 'Unknown'),
              coalesce("to".name, 'Unknown')) AS message
FROM typed WHERE "type".name = 'PASS'
