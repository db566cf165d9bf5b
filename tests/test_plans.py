"""Physical plans keep the work on the JVM and never gather a match into one window."""

import os

from touchline.operators import scan
from touchline.plans import raw_log_jobs


def _plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_feeds_have_no_python_stage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (raw_log_jobs.shot_alerts, raw_log_jobs.running_score, raw_log_jobs.scoreboard):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_pressure_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(raw_log_jobs.pressure_alerts_ingest_clock(spark, folder))
    assert plan.count("MapInPandas") == 1
    for line in plan.splitlines():
        if "windowspecdefinition(match_id" in line:
            # every window over a match is also cut by block
            assert "_blk" in line, line


def test_next_values_reads_no_row_again(spark):
    """A window that reaches forward to the end of a match is summed up anew for every row."""
    df = spark.createDataFrame([("M", 0, None), ("M", 1, 5)], "k string, at long, v long")
    assert "unboundedfollowing" not in _plan(scan.next_values(df, ["k"], ["at"], "v"))
