-- The pressure rule stepped record by record per match with a recursive query.
-- {now} is the clock in milliseconds, {keep} selects the actions the rule sees
-- and {window} is the window length.
, ordered AS (
    SELECT *, {now} AS now_ms,
           row_number() OVER (PARTITION BY match_id ORDER BY "offset", "partition") AS rn
    FROM actions WHERE {keep}
),
walk AS (
    SELECT match_id, CAST(0 AS BIGINT) AS rn, 0 AS streak, CAST(NULL AS BIGINT) AS anchor,
           CAST(NULL AS VARCHAR) AS team, false AS alert, 0 AS reached,
           CAST(NULL AS INTEGER) AS window_partition, CAST(NULL AS BIGINT) AS window_offset
    FROM (SELECT DISTINCT match_id FROM ordered)
    UNION ALL
    SELECT match_id, rn,
           CASE WHEN alert THEN 0 ELSE reached END, anchor, team, alert, reached, window_partition, window_offset
    FROM (
        SELECT o.match_id, o.rn,
               CASE WHEN NOT o.in_zone THEN 0 WHEN opens THEN 1 ELSE w.streak + 1 END AS reached,
               o.in_zone AND (CASE WHEN opens THEN 1 ELSE w.streak + 1 END) >= 10 AS alert,
               CASE WHEN o.in_zone AND opens THEN o.now_ms ELSE w.anchor END AS anchor,
               CASE WHEN o.in_zone AND opens THEN o.team_name ELSE w.team END AS team,
               CASE WHEN o.in_zone AND opens THEN o."partition" ELSE w.window_partition END AS window_partition,
               CASE WHEN o.in_zone AND opens THEN o."offset" ELSE w.window_offset END AS window_offset
        FROM (SELECT w.*, o.rn AS next_rn FROM walk w JOIN ordered o ON o.match_id = w.match_id AND o.rn = w.rn + 1) w
        JOIN (SELECT o.*, o.match_id AS m FROM ordered o) o ON o.match_id = w.match_id AND o.rn = w.next_rn,
        LATERAL (SELECT w.team IS NULL OR o.team_name <> w.team OR o.now_ms - w.anchor > {window} AS opens)
    )
),
stepped AS (
    SELECT o.*, w.streak AS left_streak, w.reached, w.alert, w.anchor AS anchor_ms, w.team AS state_team,
           w.window_partition, w.window_offset
    FROM walk w JOIN ordered o USING (match_id, rn)
),
alerts AS (
    SELECT match_id, "partition", "offset", team_name AS team, 'Pressão ofensiva alta' AS insight, match_clock
    FROM stepped WHERE alert
)
