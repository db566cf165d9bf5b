-- uses: decoded_raw_log
SELECT r."partition", r.n_rows AS "rows", d.records, r.n_rows - d.records AS repeated, d.null_keys, d.null_events,
       d.malformed, d.invalid, t.retried
FROM (SELECT "partition", CAST(count(*) AS BIGINT) AS n_rows FROM raw_log GROUP BY 1) r
JOIN (SELECT "partition", CAST(count(*) AS BIGINT) AS records,
             CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
             CAST(count(*) FILTER (WHERE null_event) AS BIGINT) AS null_events,
             CAST(count(*) FILTER (WHERE reason = 'malformed') AS BIGINT) AS malformed,
             CAST(count(*) FILTER (WHERE reason IN ('unknown_field', 'wrong_shape')) AS BIGINT) AS invalid
      FROM decoded GROUP BY 1) d USING ("partition")
JOIN (SELECT "partition", CAST(sum(n - 1) AS BIGINT) AS retried
      FROM (SELECT "partition", key, value, "timestamp", count(*) AS n FROM records GROUP BY ALL) GROUP BY 1) t
  USING ("partition")
