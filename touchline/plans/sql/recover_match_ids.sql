-- uses: decoded_raw_log
, named AS (
    SELECT key, "partition", "offset", "timestamp", translate(trim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling,
           CASE WHEN reason IS NULL OR json_type(v, '$.subtypes') = 'OBJECT' THEN "from" END AS player
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM decoded)
),
names AS (
    SELECT spelling, arg_min(key, row(-n, key)) AS match_id
    FROM (SELECT spelling, key, count(*) AS n FROM named WHERE key IS NOT NULL GROUP BY ALL) GROUP BY spelling
),
near AS (
    SELECT l."partition", l."offset", n.match_id, abs(epoch_us(k."timestamp") - epoch_us(l."timestamp")) AS apart
    FROM named l JOIN named k ON l.key IS NULL AND k.key IS NOT NULL AND l.player.id = k.player.id AND l.player.name = k.player.name
    JOIN names n ON n.spelling = k.spelling
),
found AS (
    SELECT "partition", "offset", CASE WHEN min(match_id) = max(match_id) THEN min(match_id) END AS match_id
    FROM (SELECT *, min(apart) OVER (PARTITION BY "partition", "offset") AS least FROM near) WHERE apart = least GROUP BY ALL
)
SELECT "partition", "offset", key, coalesce(n.match_id, f.match_id) AS match_id,
       CASE WHEN key = n.match_id THEN 'kept' WHEN key IS NOT NULL THEN 'respelled' WHEN f.match_id IS NOT NULL THEN 'recovered' ELSE 'lost' END AS action
FROM named LEFT JOIN names n USING (spelling) LEFT JOIN found f USING ("partition", "offset")
