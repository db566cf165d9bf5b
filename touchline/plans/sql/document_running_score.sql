-- uses: decoded_match_files
SELECT file_name, match_id, seq, side, goals_a, goals_b, match_clock,
       printf('GOOOOOOOOOOOOOOOOL! [%s | Tempo: %s] -- PLACAR: Team A %d x %d Team B', match_id, match_clock, goals_a, goals_b) AS message
FROM (
    SELECT *, CAST(count(*) FILTER (WHERE side = 'A') OVER w AS INTEGER) AS goals_a,
              CAST(count(*) FILTER (WHERE side = 'B') OVER w AS INTEGER) AS goals_b
    FROM doc_events WHERE is_goal
    WINDOW w AS (PARTITION BY file_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
