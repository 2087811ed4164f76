"""The training progress stream: late, repeated and reordered records, restarts, reads in between."""

from __future__ import annotations

import datetime as dt
import random

from corvid.sources.tables import SCHEMAS
from corvid.streaming.progress import read_progress, start_progress_stream

START = dt.datetime(2026, 1, 1)


def expected(rows):
    out = {}
    for run in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run]
        failed = [r[1] for r in mine if r[6] is not None and (r[6] != r[6] or abs(r[6]) == float("inf"))]
        out[run] = (max(r[1] for r in mine), len({r[1:4] for r in mine}), min(failed, default=None), max(r[8] for r in mine))
    return out


def found(spark, checkpoint):
    return {r["run_id"]: tuple(r)[1:] for r in read_progress(spark, checkpoint).selectExpr(
        "run_id", "last_epoch", "n_batches", "failed_epoch", "cast(last_logged as timestamp_ntz)").collect()}


def test_any_order_and_restarts_give_the_same_progress(spark, tmp_path):
    rng, log, checkpoint = random.Random(1), str(tmp_path / "log"), str(tmp_path / "checkpoint")
    rows = [(run, epoch, phase, batch, 8, 8, rng.choice([0.5, 0.5, 0.5, float("nan"), float("-inf")]) if run == 2 else 0.5, 4,
             START + dt.timedelta(minutes=rng.randrange(10000)))
            for run in (1, 2, 3) for epoch in range(4) for phase in ("train", "test") for batch in range(3)]
    rows.append((4, 0, "train", 0, 8, 0, None, 0, START))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    seen = []
    for part in (rows[:30], rows[30:31], rows[31:]):
        spark.createDataFrame([r[:8] + (r[8].replace(tzinfo=dt.timezone.utc),) for r in part], SCHEMAS["batch_log"]).repartition(
            3).write.mode("append").parquet(log)
        seen += part
        start_progress_stream(spark, log, checkpoint, max_files_per_trigger=2).awaitTermination()
        assert found(spark, checkpoint) == expected(seen)


def test_progress_is_readable_while_the_stream_runs(spark, tmp_path):
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    row = (1, 0, "train", 0, 8, 8, 0.5, 4, START.replace(tzinfo=dt.timezone.utc))
    spark.createDataFrame([row], SCHEMAS["batch_log"]).write.parquet(log)
    stream = start_progress_stream(spark, log, checkpoint, available_now=False)
    try:
        stream.processAllAvailable()
        assert found(spark, checkpoint)[1][:2] == (0, 1) and stream.isActive
    finally:
        stream.stop()
