"""The score reconciliation equals a direct comparison of the two boards."""

import os

from touchline.plans import document_jobs, raw_log_jobs


def test_reconciliation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = [(r.match_id, r.file_name, r.goals_a, r.goals_b) for r in document_jobs.document_scoreboard(spark, folder).collect()]
    board = {r.match_id: (r.goals_a, r.goals_b) for r in raw_log_jobs.scoreboard(spark, folder).collect()}
    want = []
    for match_id, file_name, a, b in docs:
        log = board.get(match_id)
        status = "document_only" if log is None else ("same" if log == (a, b) else "differs")
        want.append((match_id, file_name, a, b, None if log is None else log[0], None if log is None else log[1], status))
    seen = {d[0] for d in docs}
    for match_id, (a, b) in board.items():
        if match_id not in seen:
            want.append((match_id, None, None, None, a, b, "log_only"))
    got = [tuple(r) for r in document_jobs.score_reconciliation(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
