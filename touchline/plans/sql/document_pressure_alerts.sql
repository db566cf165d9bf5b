-- uses: decoded_match_files
-- The pressure rule stepped event by event per file, on the replay clock (23 ms per event).
, ordered AS (
    SELECT file_name, match_id, seq, team_name, match_clock, seq * 23 AS now_ms,
           coalesce(NOT isnan("start".x) AND CASE
               WHEN team_name = 'Team A' AND period = 1 THEN "start".x >= 0.67
               WHEN team_name = 'Team A' AND period = 2 THEN "start".x <= 0.33
               WHEN period = 1 THEN "start".x <= 0.33
               WHEN period = 2 THEN "start".x >= 0.67
               ELSE false END, false) AS in_zone,
           row_number() OVER (PARTITION BY file_name ORDER BY seq) AS rn
    FROM doc_events WHERE "type".name IN ('PASS', 'SHOT', 'CARRY') AND "start".x IS NOT NULL
),
walk AS (
    SELECT file_name, CAST(0 AS BIGINT) AS rn, 0 AS streak, CAST(NULL AS BIGINT) AS anchor,
           CAST(NULL AS VARCHAR) AS team, false AS alert
    FROM (SELECT DISTINCT file_name FROM ordered)
    UNION ALL
    SELECT file_name, rn, CASE WHEN alert THEN 0 ELSE reached END, anchor, team, alert
    FROM (
        SELECT o.file_name, o.rn,
               CASE WHEN NOT o.in_zone THEN 0 WHEN opens THEN 1 ELSE w.streak + 1 END AS reached,
               o.in_zone AND (CASE WHEN opens THEN 1 ELSE w.streak + 1 END) >= 10 AS alert,
               CASE WHEN o.in_zone AND opens THEN o.now_ms ELSE w.anchor END AS anchor,
               CASE WHEN o.in_zone AND opens THEN o.team_name ELSE w.team END AS team
        FROM walk w JOIN ordered o ON o.file_name = w.file_name AND o.rn = w.rn + 1,
        LATERAL (SELECT w.team IS NULL OR o.team_name <> w.team OR o.now_ms - w.anchor > 10000 AS opens)
    )
)
SELECT o.file_name, o.match_id, o.seq, o.team_name AS team, 'Pressão ofensiva alta' AS insight, o.match_clock
FROM walk w JOIN ordered o USING (file_name, rn) WHERE w.alert
