"""Match documents: unnesting, normalising, rejection and the upserted events table.

The documents are made up for the test in the provider's loose style.
"""

import json
import datetime
from touchline.plans import document_jobs, live_jobs, raw_log_jobs
from touchline.sources import workspace

T0 = datetime.datetime(2026, 9, 1, 12, 0, 0)


def event(i, type_name="PASS", **extra):
    e = {"index": i, "team": {"id": "FIFATMA", "name": "Team A"}, "type": {"id": 1, "name": type_name},
         "start": {"frame": i, "time": i * 1.0, "x": 0.5, "y": 0.5}, "period": "1", "extra": "ignored"}
    e.update(extra)
    return e


def doc(events, **root):
    body = {"metadata": {"provider": "test"}}
    body.update(root)
    if events is not None:
        body["data"] = events
    return json.dumps(body)


def files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string, modified_at timestamp")


def test_jobs_go_on_in_their_folders(spark):
    """A corrected delivery arrives between two runs: the log keeps both, the results hold the later one."""
    later = T0 + datetime.timedelta(hours=1)
    folder, log, table = (workspace.fresh_dir(spark, n) for n in ("deliveries", "published", "events"))
    first = [("in/Game_1.json", doc([event(1), event(2), event(3)]), T0), ("in/Game_2.json", doc([event(1)]), T0)]
    files(spark, first).write.parquet(f"{folder}/match_files.parquet")

    def run():
        ingested = document_jobs.ingest_match_files(spark, folder, log).select("match_id", "seq").collect()
        merged = document_jobs.upsert_match_events(spark, folder, table).select("match_id", "seq").collect()
        assert sorted(ingested) == sorted(merged)
        return sorted(map(tuple, ingested))
    assert run() == [("Game_1", 0), ("Game_1", 1), ("Game_1", 2), ("Game_2", 0)]
    files(spark, [("in/Game_1.json", doc([event(1), event(2, "SHOT")]), later)]).write.mode("append").parquet(f"{folder}/match_files.parquet")
    assert run() == run() == [("Game_1", 0), ("Game_1", 1), ("Game_2", 0)]
    assert spark.read.parquet(f"{log}/log").count() == 6


def test_match_day(spark):
    """Readers follow the log that arriving documents are published to; a second part of the day goes on with the score."""
    goal = {"subtypes": {"id": 9, "name": "GOAL"}}
    folder, work = workspace.fresh_dir(spark, "day"), workspace.fresh_dir(spark, "work")
    whole = workspace.fresh_dir(spark, "whole")
    spell = [event(i, start={"frame": i, "time": float(i), "x": 0.9, "y": 0.5}) for i in range(10)]
    parts = [[("in/Game_1.json", doc([*spell, event(10, "SHOT", **goal)]), T0), ("in/Game_2.json", "{", T0)],
             [("in/b/Game_1.json", doc([event(1, "CARD"), event(2, "SHOT", **goal)]), T0 + datetime.timedelta(hours=1))]]
    for part in parts:
        files(spark, part).coalesce(1).write.mode("append").parquet(f"{folder}/match_files.parquet")
        lines = live_jobs.live_match_day(spark, folder, work)
    rows = sorted((r.sink, r.file_name, r.seq, r.message) for r in lines.collect())
    assert [r[:3] for r in rows] == [("card", "in/b/Game_1.json", 0), ("insight", "in/Game_1.json", 9), ("score", "in/Game_1.json", 10),
                                     ("score", "in/b/Game_1.json", 1), ("shot", "in/Game_1.json", 10), ("shot", "in/b/Game_1.json", 1)]
    assert "Team A 2 x 0 Team B" in rows[3][3]
    published = live_jobs.DocumentIngest(f"{work}/documents")
    log = published.log(spark)
    assert sorted(r.offset for r in log.collect()) == list(range(13)) and published.quarantine(spark).count() == 1
    log.write.parquet(f"{whole}/raw_log.parquet")
    assert {r.message for r in raw_log_jobs.running_score(spark, whole).collect()} == {r[3] for r in rows if r[0] == "score"}


def test_a_batch_that_is_run_again_changes_nothing(spark):
    """As after a crash between writing a batch and noting that it is done."""
    published = live_jobs.DocumentIngest(workspace.fresh_dir(spark, "again"))
    batches = [files(spark, [(f"in/Game_{i}.json", doc([event(1), event(2)]), T0)]) for i in range(3)]
    for epoch in (0, 1, 1, 2):
        published(batches[epoch], epoch)
    log = published.log(spark).collect()
    assert len(log) == 6 and {p: sorted(r.offset for r in log if r.partition == p) for p in {r.partition for r in log}} == {
        p: list(range(sum(r.partition == p for r in log))) for p in {r.partition for r in log}}
    sink = live_jobs.EpochSink(workspace.fresh_dir(spark, "lines"), "file_name")
    for epoch in (0, 0, 1):
        sink(batches[epoch], epoch)
    assert sorted(r.value for r in spark.read.text(f"{sink.path}/lines").collect()) == ["in/Game_0.json", "in/Game_1.json"]
