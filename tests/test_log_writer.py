"""Publishing a captured log: one partition per key, ordered offsets, no record twice."""

import os
from collections import Counter, defaultdict

from touchline.sources import log_writer, workspace


def test_publish_and_resume(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_log.parquet"))
    records = log_writer.raw_records(log)
    target = f"{workspace.fresh_dir(spark, 'log-test')}/log"
    half = records.filter("source_offset < 200")
    log_writer.append_records(spark, half, target, block_rows=7)
    log_writer.append_records(spark, records, target, block_rows=7)
    log_writer.append_records(spark, records, target, block_rows=7)
    written = spark.read.parquet(target).collect()

    source = [(r.key, r.value, r.timestamp) for r in records.collect()]
    assert Counter((r.key, r.value, r.timestamp) for r in written) == Counter(source)
    assert len({(r.partition, r.offset) for r in written}) == len(written)
    by_key = defaultdict(list)
    for r in written:
        if r.key is not None:
            by_key[r.key].append(r)
    for rows in by_key.values():
        assert len({r.partition for r in rows}) == 1
        in_source_order = sorted(rows, key=lambda r: (r.source_offset, r.source_partition))
        offsets = [r.offset for r in in_source_order]
        assert offsets == sorted(offsets)
