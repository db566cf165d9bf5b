-- Reader positions: the latest commit of each reader and partition.
WITH positions AS (
    SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS position,
           CAST(count(*) AS BIGINT) AS commits, max(committed_at) AS last_commit_at
    FROM reader_commits GROUP BY ALL
),
records AS (
    SELECT DISTINCT 'events-raw' AS topic, "partition", "offset" FROM raw_log
    UNION ALL
    SELECT DISTINCT 'insights' AS topic, "partition", "offset" FROM insight_log
)
