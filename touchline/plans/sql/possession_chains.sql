-- uses: decoded_raw_log
, acts AS (
    SELECT *, "type".name AS type_name, "end".x AS end_x,
           row_number() OVER (PARTITION BY match_id ORDER BY "offset", "partition") AS n,
           row_number() OVER (PARTITION BY match_id, team_name, period ORDER BY "offset", "partition") AS own
    FROM typed WHERE "type".name IN ('PASS', 'CARRY', 'SHOT')
),
placed AS (
    SELECT a.*, row("offset", "partition") AS place, g."offset" IS NOT NULL AS goal
    FROM acts a LEFT JOIN (SELECT "partition", "offset" FROM goal_events) g USING ("partition", "offset")
)
SELECT arg_min("partition", n) AS "partition", min("offset") AS "offset", match_id, team_name, period,
       count(*) AS actions, count(*) FILTER (WHERE type_name = 'PASS') AS passes, count(*) FILTER (WHERE type_name = 'SHOT') AS shots,
       count(*) FILTER (WHERE goal) AS goals, count(DISTINCT "from".name) AS players,
       arg_min(match_clock, n) AS start_clock, arg_max(match_clock, n) AS end_clock,
       arg_min_null(start_x, n) AS start_x, arg_max_null(end_x, n) AS end_x
FROM placed GROUP BY match_id, team_name, period, n - own
