-- Match documents unnested and decoded in DuckDB: one row per element of each
-- delivery's data list, with the delivery's fault and each element's reason.
WITH RECURSIVE docs AS (
    SELECT file_name, modified_at, regexp_replace(string_split(file_name, '/')[-1], '\.json$', '') AS match_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS root
    FROM match_files
),
deliveries AS (
    SELECT *, CASE WHEN root IS NULL THEN 'malformed'
                   WHEN json_type(root, '$.data') IS NULL OR json_type(root, '$.data') = 'NULL' THEN 'no_data' END AS fault
    FROM docs
),
elements AS (
    SELECT file_name, modified_at, match_id, CAST(generate_subscripts(els, 1) - 1 AS BIGINT) AS seq, unnest(els) AS v
    FROM (SELECT *, CASE WHEN json_type(root, '$.data') = 'ARRAY' THEN json_extract(root, '$.data[*]')
                         ELSE [json_extract(root, '$.data')] END AS els
          FROM deliveries WHERE fault IS NULL)
),
element_checks AS (
    SELECT *,
           CASE WHEN json_type(v) <> 'OBJECT' THEN 'malformed'
                WHEN (json_type(v, '$.team') = 'OBJECT' AND len(list_filter(json_keys(v, '$.team'), lambda k: k NOT IN ('id','name'))) > 0) OR (json_type(v, '$.type') = 'OBJECT' AND len(list_filter(json_keys(v, '$.type'), lambda k: k NOT IN ('id','name'))) > 0) OR (json_type(v, '$.from') = 'OBJECT' AND len(list_filter(json_keys(v, '$.from'), lambda k: k NOT IN ('id','name'))) > 0) OR (json_type(v, '$.to') = 'OBJECT' AND len(list_filter(json_keys(v, '$.to'), lambda k: k NOT IN ('id','name'))) > 0) OR (json_type(v, '$.start') = 'OBJECT' AND len(list_filter(json_keys(v, '$.start'), lambda k: k NOT IN ('frame','time','x','y'))) > 0) OR (json_type(v, '$.end') = 'OBJECT' AND len(list_filter(json_keys(v, '$.end'), lambda k: k NOT IN ('frame','time','x','y'))) > 0) OR coalesce(list_bool_or(list_transform((CASE WHEN json_type(v, '$.subtypes') = 'ARRAY' THEN json_extract(v, '$.subtypes[*]') WHEN json_type(v, '$.subtypes') = 'OBJECT' THEN [json_extract(v, '$.subtypes')] END), lambda e: json_type(e) = 'OBJECT' AND len(list_filter(json_keys(e), lambda k: k NOT IN ('id','name'))) > 0)), false) THEN 'unknown_field'
                WHEN (json_type(v, '$.team') IS NOT NULL AND json_type(v, '$.team') <> 'NULL' AND (json_type(v, '$.team') <> 'OBJECT' OR NOT (coalesce(json_type(v, '$.team.id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true) AND coalesce(json_type(v, '$.team.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true)))) OR (json_type(v, '$.type') IS NOT NULL AND json_type(v, '$.type') <> 'NULL' AND (json_type(v, '$.type') <> 'OBJECT' OR NOT (coalesce(json_type(v, '$.type.id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true) AND coalesce(json_type(v, '$.type.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true)))) OR (json_type(v, '$.from') IS NOT NULL AND json_type(v, '$.from') <> 'NULL' AND (json_type(v, '$.from') <> 'OBJECT' OR NOT (coalesce(json_type(v, '$.from.id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true) AND coalesce(json_type(v, '$.from.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true)))) OR (json_type(v, '$.to') IS NOT NULL AND json_type(v, '$.to') <> 'NULL' AND (json_type(v, '$.to') <> 'OBJECT' OR NOT (coalesce(json_type(v, '$.to.id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true) AND coalesce(json_type(v, '$.to.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true)))) OR (json_type(v, '$.start') IS NOT NULL AND json_type(v, '$.start') <> 'NULL' AND (json_type(v, '$.start') <> 'OBJECT' OR NOT ((CASE WHEN json_type(v, '$.start.frame') IS NULL OR json_type(v, '$.start.frame') = 'NULL' THEN true WHEN json_type(v, '$.start.frame') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.start.frame')::DOUBLE) AS INTEGER) IS NOT NULL WHEN json_type(v, '$.start.frame') = 'VARCHAR' THEN regexp_full_match(json_extract_string(v, '$.start.frame'), '\s*[-+]?[0-9]+\s*') AND try_cast(trim(json_extract_string(v, '$.start.frame')) AS INTEGER) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.start.time') IS NULL OR json_type(v, '$.start.time') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.start.time') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.time')) AS DOUBLE) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.start.x') IS NULL OR json_type(v, '$.start.x') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.start.x') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.x')) AS DOUBLE) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.start.y') IS NULL OR json_type(v, '$.start.y') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.start.y') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.y')) AS DOUBLE) IS NOT NULL ELSE false END)))) OR (json_type(v, '$.end') IS NOT NULL AND json_type(v, '$.end') <> 'NULL' AND (json_type(v, '$.end') <> 'OBJECT' OR NOT ((CASE WHEN json_type(v, '$.end.frame') IS NULL OR json_type(v, '$.end.frame') = 'NULL' THEN true WHEN json_type(v, '$.end.frame') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.end.frame')::DOUBLE) AS INTEGER) IS NOT NULL WHEN json_type(v, '$.end.frame') = 'VARCHAR' THEN regexp_full_match(json_extract_string(v, '$.end.frame'), '\s*[-+]?[0-9]+\s*') AND try_cast(trim(json_extract_string(v, '$.end.frame')) AS INTEGER) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.end.time') IS NULL OR json_type(v, '$.end.time') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.end.time') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.time')) AS DOUBLE) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.end.x') IS NULL OR json_type(v, '$.end.x') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.end.x') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.x')) AS DOUBLE) IS NOT NULL ELSE false END) AND (CASE WHEN json_type(v, '$.end.y') IS NULL OR json_type(v, '$.end.y') IN ('NULL','BIGINT','UBIGINT','DOUBLE') THEN true WHEN json_type(v, '$.end.y') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.y')) AS DOUBLE) IS NOT NULL ELSE false END)))) OR (json_type(v, '$.subtypes') IS NOT NULL AND json_type(v, '$.subtypes') <> 'NULL' AND (json_type(v, '$.subtypes') NOT IN ('ARRAY', 'OBJECT') OR coalesce(list_bool_or(list_transform((CASE WHEN json_type(v, '$.subtypes') = 'ARRAY' THEN json_extract(v, '$.subtypes[*]') WHEN json_type(v, '$.subtypes') = 'OBJECT' THEN [json_extract(v, '$.subtypes')] END), lambda e: NOT (json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true) AND coalesce(json_type(e, '$.name') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','NULL'), true))))), false))) OR NOT (CASE WHEN json_type(v, '$.index') IS NULL OR json_type(v, '$.index') = 'NULL' THEN true WHEN json_type(v, '$.index') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.index')::DOUBLE) AS INTEGER) IS NOT NULL WHEN json_type(v, '$.index') = 'VARCHAR' THEN regexp_full_match(json_extract_string(v, '$.index'), '\s*[-+]?[0-9]+\s*') AND try_cast(trim(json_extract_string(v, '$.index')) AS INTEGER) IS NOT NULL ELSE false END) OR NOT (CASE WHEN json_type(v, '$.period') IS NULL OR json_type(v, '$.period') = 'NULL' THEN true WHEN json_type(v, '$.period') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.period')::DOUBLE) AS INTEGER) IS NOT NULL WHEN json_type(v, '$.period') = 'VARCHAR' THEN regexp_full_match(json_extract_string(v, '$.period'), '\s*[-+]?[0-9]+\s*') AND try_cast(trim(json_extract_string(v, '$.period')) AS INTEGER) IS NOT NULL ELSE false END) THEN 'wrong_shape' END AS reason
    FROM elements
),
first_bad AS (
    SELECT file_name, modified_at, min(seq) FILTER (WHERE reason IS NOT NULL) AS seq
    FROM element_checks GROUP BY ALL
),
normalized AS (
    SELECT e.file_name, e.modified_at, e.match_id, e.seq,
           coalesce((CASE WHEN json_type(v, '$.index') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.index')::DOUBLE) AS INTEGER) WHEN json_type(v, '$.index') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.index')) AS INTEGER) END), 0) AS "index",
           CASE WHEN json_type(v, '$.team') = 'OBJECT' THEN {'id': json_extract_string(v, '$.team.id'), 'name': json_extract_string(v, '$.team.name')} END AS team,
           CASE WHEN json_type(v, '$.type') = 'OBJECT' THEN {'id': json_extract_string(v, '$.type.id'), 'name': json_extract_string(v, '$.type.name')} END AS "type",
           list_transform((CASE WHEN json_type(v, '$.subtypes') = 'ARRAY' THEN json_extract(v, '$.subtypes[*]') WHEN json_type(v, '$.subtypes') = 'OBJECT' THEN [json_extract(v, '$.subtypes')] END), lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'id': json_extract_string(e, '$.id'), 'name': json_extract_string(e, '$.name')} END) AS subtypes,
           CASE WHEN json_type(v, '$.start') = 'OBJECT' THEN {'frame': (CASE WHEN json_type(v, '$.start.frame') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.start.frame')::DOUBLE) AS INTEGER) WHEN json_type(v, '$.start.frame') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.frame')) AS INTEGER) END), 'time': (CASE WHEN json_type(v, '$.start.time') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.start.time')::DOUBLE WHEN json_type(v, '$.start.time') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.time')) AS DOUBLE) END), 'x': (CASE WHEN json_type(v, '$.start.x') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.start.x')::DOUBLE WHEN json_type(v, '$.start.x') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.x')) AS DOUBLE) END), 'y': (CASE WHEN json_type(v, '$.start.y') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.start.y')::DOUBLE WHEN json_type(v, '$.start.y') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.start.y')) AS DOUBLE) END)} END AS "start",
           CASE WHEN json_type(v, '$.end') = 'OBJECT' THEN {'frame': (CASE WHEN json_type(v, '$.end.frame') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.end.frame')::DOUBLE) AS INTEGER) WHEN json_type(v, '$.end.frame') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.frame')) AS INTEGER) END), 'time': (CASE WHEN json_type(v, '$.end.time') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.end.time')::DOUBLE WHEN json_type(v, '$.end.time') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.time')) AS DOUBLE) END), 'x': (CASE WHEN json_type(v, '$.end.x') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.end.x')::DOUBLE WHEN json_type(v, '$.end.x') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.x')) AS DOUBLE) END), 'y': (CASE WHEN json_type(v, '$.end.y') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(v, '$.end.y')::DOUBLE WHEN json_type(v, '$.end.y') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.end.y')) AS DOUBLE) END)} END AS "end",
           coalesce((CASE WHEN json_type(v, '$.period') IN ('BIGINT','UBIGINT','DOUBLE') THEN try_cast(trunc(json_extract(v, '$.period')::DOUBLE) AS INTEGER) WHEN json_type(v, '$.period') = 'VARCHAR' THEN try_cast(trim(json_extract_string(v, '$.period')) AS INTEGER) END), 0) AS period,
           CASE WHEN json_type(v, '$.from') = 'OBJECT' THEN {'id': json_extract_string(v, '$.from.id'), 'name': json_extract_string(v, '$.from.name')} END AS "from",
           CASE WHEN json_type(v, '$.to') = 'OBJECT' THEN {'id': json_extract_string(v, '$.to.id'), 'name': json_extract_string(v, '$.to.name')} END AS "to"
    FROM element_checks e JOIN first_bad b USING (file_name, modified_at)
    WHERE b.seq IS NULL
),
current_events AS (
    SELECT n.file_name, n.match_id, n.seq, n.modified_at, n."index", n.team, n."type", n.subtypes, n."start",
           n."end", n.period, n."from", n."to"
    FROM normalized n
    JOIN (SELECT d.file_name, max(d.modified_at) AS modified_at
          FROM deliveries d LEFT JOIN first_bad b USING (file_name, modified_at)
          WHERE d.fault IS NULL AND b.seq IS NULL GROUP BY 1) l USING (file_name, modified_at)
),
doc_events AS (
    SELECT *, coalesce(team.name, 'Unknown') AS team_name,
           CASE WHEN team.id = 'FIFATMA' THEN 'A' ELSE 'B' END AS side,
           "type".name = 'SHOT' AND coalesce(list_contains(list_transform(subtypes, lambda st: st.name), 'GOAL'), false) AS is_goal,
           printf('[%02d:%02d]', trunc(s / 60.0)::INTEGER, s - trunc(s / 60.0)::INTEGER * 60) AS match_clock
    FROM (SELECT *, CASE WHEN "end".time IS NULL OR isnan("end".time) THEN 0
                         ELSE trunc(greatest(least("end".time, 2147483647), -2147483648))::INTEGER END AS s
          FROM current_events)
)
