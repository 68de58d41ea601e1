"""Streaming jobs across stops and restarts, on a small made-up feed."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from wordmill.sources.store import VersionedTable
from wordmill.sources.tables import SCHEMAS
from wordmill.streaming import jobs

T0 = datetime(2026, 1, 1, 10, 0, 0)


def feed_rows(step: int, lines: list[str], producer: str = "p1", copies: int = 1) -> list[tuple]:
    """Made-up feed rows: one file per step, every line landed at the same time."""
    landed = T0 + timedelta(hours=step)
    rows = [(f"feed/{producer}/chunk-{step}.log", i + 1, producer, line, landed - timedelta(minutes=5), landed)
            for i, line in enumerate(lines)]
    return rows * copies


def land(spark, folder: str, step: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS["line_feed"]).coalesce(1).write.parquet(f"{folder}/step-{step:03d}")


def run(query) -> None:
    query.awaitTermination()


def test_running_counts_vocabulary_and_metrics_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    counts = VersionedTable(spark, os.path.join(scratch, "counts"))
    vocab = VersionedTable(spark, os.path.join(scratch, "vocab"), schema=jobs.VOCABULARY_SCHEMA)
    observed = VersionedTable(spark, os.path.join(scratch, "observed"))
    known = spark.createDataFrame([("known",)], "word STRING")
    steps = [["a b a"], ["b c", "known"], []]
    expected_counts = [{"a": 2, "b": 1}, {"a": 2, "b": 2, "c": 1, "known": 1}]
    for step, lines in enumerate(steps):
        if lines:
            # The second step lands its file twice; copies of a line count once.
            land(spark, landing, step, feed_rows(step, lines, copies=1 + step))
        run(jobs.start_token_increments(jobs.table_stream(spark, landing, "line_feed"), counts,
                                        os.path.join(scratch, "ck-counts")))
        run(jobs.start_vocabulary_stream(jobs.table_stream(spark, landing, "line_feed"), known, vocab,
                                         os.path.join(scratch, "ck-vocab")))
        run(jobs.start_observed_counts(jobs.table_stream(spark, landing, "line_feed"), observed,
                                       os.path.join(scratch, "ck-observed")))
        got = {r.word: r.cnt for r in counts.read().collect()}
        assert got == expected_counts[min(step, 1)]
    assert sorted(r.word for r in vocab.read().collect()) == ["a", "b", "c"]
    words = vocab.read().collect()
    assert len(words) == len({r.word for r in words})
    totals = jobs.ingest_totals(spark, observed).first()
    assert (totals.n_lines, totals.n_tokens) == (1 + 2 * 2, 3 + 2 * 3)


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    calls = []

    def apply(batch, batch_id, previous):
        calls.append(batch_id)
        table.commit(batch, jobs.batch_version(batch_id), kind="add")

    from wordmill.streaming.epochs import ensure_started, once_per_batch
    ensure_started(table, None)
    step = once_per_batch(table, apply)
    df = spark.createDataFrame([("a", 1)], "word STRING, cnt BIGINT")
    step(df, 0)
    step(df, 0)
    assert calls == [0]
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 1}


def test_hourly_counts_drop_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table = VersionedTable(spark, os.path.join(scratch, "hourly"), key=["window_start", "word"], schema=jobs.HOURLY_SCHEMA)
    closed = VersionedTable(spark, os.path.join(scratch, "closed"), key=["window_start", "word"], schema=jobs.HOURLY_SCHEMA)
    base = datetime(2026, 1, 1, 0, 0, 0)
    rows = [("f1", 1, "p", "x", base + timedelta(hours=5), base + timedelta(hours=5, minutes=1)),
            ("f2", 1, "p", "y", base + timedelta(hours=2, minutes=30), base + timedelta(hours=6)),  # 2.5 h behind: late
            ("f3", 1, "p", "z", base + timedelta(hours=3, minutes=30), base + timedelta(hours=7)),  # 1.5 h behind: kept
            ("f4", 1, "p", "w", None, base + timedelta(hours=8)),
            ("f5", 1, "p", "v", base + timedelta(hours=7), base + timedelta(hours=9)),  # others landing with it may be of hour 3
            ("f6", 1, "p", "u", base + timedelta(hours=7), base + timedelta(hours=10))]  # closes hours 3 and 4
    for i, r in enumerate(rows):
        assert closed.read().isEmpty()
        land(spark, landing, i, [r])
        run(jobs.start_hourly_counts(jobs.table_stream(spark, landing, "line_feed"), table, closed,
                                     os.path.join(scratch, "ck")))
    got = sorted((r.window_start.hour, r.word, r.cnt) for r in table.read().collect())
    assert got == [(3, "z", 1), (5, "x", 1), (7, "u", 1), (7, "v", 1)]
    emitted = sorted((r.window_start.hour, r.word) for r in closed.read().collect())
    assert emitted == [(3, "z")]


@pytest.mark.parametrize("rounds", [1, 3])
def test_change_stream_equals_batch_replay(spark, scratch, rounds):
    from wordmill.operators import merges
    landing = os.path.join(scratch, "landing")
    stored = spark.createDataFrame([("a", 10), ("b", 1)], "word STRING, cnt BIGINT")
    # Made-up change log rows.
    log = [(cs, cs * 10 + i, op, w, c) for cs in range(1, 4)
           for i, (op, w, c) in enumerate([("add", "a", 1), ("put_if_absent", "c", 5), ("put", "b", cs), ("ADD ", "c", 2)])]
    schema = "change_set BIGINT, seq BIGINT, op STRING, word STRING, cnt BIGINT, written_at TIMESTAMP"
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    per_round = max(1, 3 // rounds)
    for r in range(rounds):
        part = [row + (T0,) for row in log if r * per_round < row[0] <= (r + 1) * per_round or (r == rounds - 1 and row[0] > (r + 1) * per_round)]
        spark.createDataFrame(part, schema).write.parquet(f"{landing}/r{r}")
        run(jobs.start_change_stream(jobs.table_stream(spark, landing, "key_updates"), table,
                                     os.path.join(scratch, "ck"), stored))
    batch = merges.apply_change_log(stored, spark.createDataFrame([row + (T0,) for row in log], schema))
    assert {r.word: r.cnt for r in table.read().collect()} == {r.word: r.cnt for r in batch.collect()}


def test_late_lines_are_kept_however_the_input_is_cut(spark, scratch):
    """Files landing hours apart and out of order give the same lines one by one and at once."""
    import datetime

    from wordmill.streaming import jobs

    t = datetime.datetime(2026, 1, 5)
    rows = [(f"f{h}", 1, "p", "a b", t, t + datetime.timedelta(hours=h)) for h in (9, 0, 5, 9)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], jobs.SCHEMAS["line_feed"]).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    found = []
    for files in (1, None):
        feed = jobs.distinct_feed_lines(jobs.table_stream(spark, f"{scratch}/in", "line_feed", files))
        out = f"{scratch}/out-{files}"
        feed.writeStream.format("parquet").option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start(
            out).awaitTermination()
        found.append(sorted(r["feed_file"] for r in spark.read.parquet(out).collect()))
    assert found == [["f0", "f5", "f9"]] * 2


def test_a_sending_split_over_batches_counts_in_full(spark, scratch):
    first, retry = datetime(2026, 1, 1), datetime(2026, 1, 2)
    # Made-up sendings: one cut in two with a row repeated, then a retry of it.
    loads = [[("a", 1, first), ("b", 2, first)], [("b", 2, first), ("c", 4, first)], [("a", 1, retry), ("c", 4, retry)]]
    landing = os.path.join(scratch, "sendings")
    table = VersionedTable(spark, os.path.join(scratch, "sent-totals"))
    invalid = VersionedTable(spark, os.path.join(scratch, "sent-invalid"), key=["batch_id", "shard", "word"],
                             schema="batch_id BIGINT, shard STRING, word STRING, cnt BIGINT, reason STRING")
    for i, load in enumerate(loads):
        rows = [(1, "s", word, cnt, at) for word, cnt, at in load]
        spark.createDataFrame(rows, SCHEMAS["count_deltas"]).write.parquet(os.path.join(landing, f"r{i}"))
        jobs.start_delta_stream(jobs.table_stream(spark, landing, "count_deltas"), table, invalid,
                                os.path.join(scratch, "sent-state")).awaitTermination()
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 1, "b": 2, "c": 4}


def test_lines_that_landed_together_are_judged_alike_in_any_batch(spark, scratch):
    start = datetime(2026, 1, 1)
    # Made-up lines: written hour, landing hour; the last two landed at the same instant.
    hours = [("x", 5, 6), ("y", 9, 10), ("z", 4, 10), ("late", 4, 11)]
    for i, (word, written, landed) in enumerate(hours):
        land(spark, f"{scratch}/in", i, [(word, 1, "p", word, start + timedelta(hours=written), start + timedelta(hours=landed))])
    for files in (1, None):
        table, closed = (VersionedTable(spark, f"{scratch}/{name}-{files}", key=["window_start", "word"], schema=jobs.HOURLY_SCHEMA)
                         for name in ("hourly", "closed"))
        run(jobs.start_hourly_counts(jobs.table_stream(spark, f"{scratch}/in", "line_feed", files), table, closed,
                                     f"{scratch}/state-{files}"))
        assert sorted((r.window_start.hour, r.word, r.cnt) for r in table.read().collect()) == [
            (4, "z", 1), (5, "x", 1), (9, "y", 1)]
        assert sorted((r.window_start.hour, r.word, r.cnt) for r in closed.read().collect()) == [(4, "z", 1), (5, "x", 1)]


def test_an_hour_is_emitted_once_whole(spark, scratch):
    start = datetime(2026, 1, 1)
    # Made-up lines: the two in the middle landed at the same instant but are read one after the other.
    for i, (written, landed) in enumerate([(1, 2), (9, 10), (1, 10), (9, 11)]):
        land(spark, f"{scratch}/in", i, [(f"f{i}", 1, "p", "a", start + timedelta(hours=written), start + timedelta(hours=landed))])
    table, closed = (VersionedTable(spark, f"{scratch}/{name}", key=["window_start", "word"], schema=jobs.HOURLY_SCHEMA)
                     for name in ("hourly", "closed"))
    run(jobs.start_hourly_counts(jobs.table_stream(spark, f"{scratch}/in", "line_feed", 1), table, closed, f"{scratch}/state"))
    emitted = [r.cnt for v in closed.versions() for r in closed._read_data(closed.commit_info(v)["data"]).collect()]
    assert emitted == [2]


def test_progress_report_holds_every_batch(spark, scratch):
    for i in range(3):
        land(spark, f"{scratch}/in", i, feed_rows(i, ["a b"] * (i + 1)))
    table = VersionedTable(spark, f"{scratch}/observed")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        query = jobs.start_observed_counts(jobs.table_stream(spark, f"{scratch}/in", "line_feed", 1), table, f"{scratch}/state")
        run(query)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(query.recentProgress) < 3
    rows = jobs.progress_report(spark, table).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_rows, r.n_tokens) for r in rows] == [(0, 1, 2), (1, 2, 4), (2, 3, 6)]
    assert all(r.seconds > 0 and r.tokens_per_second > 0 and r.started for r in rows)


def test_lines_of_one_file_are_dealt_out_before_they_are_counted(spark, scratch, capsys):
    land(spark, f"{scratch}/in", 0, feed_rows(0, ["a b"] * 8))
    table = VersionedTable(spark, f"{scratch}/observed")
    query = jobs.start_observed_counts(jobs.table_stream(spark, f"{scratch}/in", "line_feed", 1), table, f"{scratch}/state")
    run(query)
    query.explain()
    assert "RoundRobinPartitioning" in capsys.readouterr().out
    assert {r.word: r.cnt for r in table.read().collect()} == {"a": 8, "b": 8}


def test_small_files_take_few_tasks(spark, scratch):
    landing, n = os.path.join(scratch, "landing"), 100
    os.makedirs(landing)
    for i in range(n):
        with open(os.path.join(landing, f"{i}.txt"), "w") as f:
            f.write(f"all w{i}\n")
    table = VersionedTable(spark, os.path.join(scratch, "totals"))
    query = jobs.live_count(spark, landing, table)
    run(query)
    assert {r.word: r.cnt for r in table.read().collect()} == {"all": n} | {f"w{i}": 1 for i in range(n)}
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and sum(tasks) < n
