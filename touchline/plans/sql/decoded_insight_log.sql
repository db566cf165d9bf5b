-- Insight log records decoded in DuckDB: four text members, nothing else.
WITH checked AS (
    SELECT key, "partition", "offset", "timestamp", value,
           value IS NULL OR trim(value) = 'null' AS null_event,
           CASE WHEN value IS NOT NULL AND trim(value) <> 'null' AND json_valid(value)
                     AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM insight_log
),
decoded AS (
    SELECT *,
           CASE WHEN null_event THEN NULL
                WHEN v IS NULL THEN 'malformed'
                WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ('matchId', 'team', 'insight', 'tempoRegulamentar'))) > 0
                     THEN 'unknown_field'
                WHEN NOT (coalesce(json_type(v, '$.matchId') IN ('VARCHAR', 'NULL'), true)
                          AND coalesce(json_type(v, '$.team') IN ('VARCHAR', 'NULL'), true)
                          AND coalesce(json_type(v, '$.insight') IN ('VARCHAR', 'NULL'), true)
                          AND coalesce(json_type(v, '$.tempoRegulamentar') IN ('VARCHAR', 'NULL'), true))
                     THEN 'wrong_shape' END AS reason,
           json_extract_string(v, '$.matchId') AS match_id, json_extract_string(v, '$.team') AS team,
           json_extract_string(v, '$.insight') AS insight, json_extract_string(v, '$.tempoRegulamentar') AS match_clock
    FROM checked
),
insights AS (
    SELECT * FROM decoded WHERE NOT null_event AND reason IS NULL
)
