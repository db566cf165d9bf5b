-- uses: decoded_raw_log
SELECT match_id, "partition", "offset", pos, (epoch_us("timestamp")//1000) AS ingest_ms, pos * 23 AS replay_ms,
       CASE WHEN start_time IS NULL OR isnan(start_time) THEN NULL ELSE trunc(start_time * 1000)::BIGINT END AS match_ms
FROM actions
