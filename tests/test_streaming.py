"""Streaming jobs: late rows count, restarts neither lose nor repeat rows."""

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.ledger import LoadLedger
from larder.plans import clickstream, marts
from larder.sources.raw import SourceFolder
from larder.streaming import events


def write_slices(spark, raw, folder, pieces, first=0):
    """Copy the clickstream into ordered slices, one write each so file times follow line_no.

    Slice folders are named ``slice=NN``: a file stream descends into such folders.
    """
    lo, hi = raw.agg({"line_no": "min"}).first()[0], raw.agg({"line_no": "max"}).first()[0]
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = raw.where((raw.line_no >= lo + i * step) & (raw.line_no < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/slice={first + i:02d}")


def test_event_counts_survive_a_restart(spark, small_dir, tmp_path):
    raw = SourceFolder(spark, small_dir).clickstream()
    landing = str(tmp_path / "landing")
    result, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ck")
    write_slices(spark, raw.where("line_no < 2000"), landing, 2)
    events.run_to_end(events.start_event_counts(spark, landing, result, checkpoint, files_per_batch=1))
    # More rows arrive after the stop, including rows dated before days already seen.
    write_slices(spark, raw.where("line_no >= 2000"), landing, 2, first=2)
    events.run_to_end(events.start_event_counts(spark, landing, result, checkpoint, files_per_batch=1))
    got = events.current_event_counts(spark, result)
    want = marts.event_funnel(clickstream.typed_events(raw))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_load_matches_batch_build_and_replays_safely(spark, small_dir, tmp_path, monkeypatch):
    raw = SourceFolder(spark, small_dir).clickstream()
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ck")
    ledger = events.clickstream_ledger(spark, "replayed")
    write_slices(spark, raw.where("line_no < 2000"), landing, 2)
    events.run_to_end(events.start_clickstream_load(spark, landing, ledger, checkpoint, files_per_batch=1))
    assert spark.table("dw.fact_app_events").count() == raw.where("line_no < 2000").count()

    # The next batch stops after writing its rows and before its entry in the ledger.
    write_slices(spark, raw.where("line_no >= 2000"), landing, 2, first=2)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(LoadLedger, "commit", stop)
        with pytest.raises(Exception):
            events.run_to_end(events.start_clickstream_load(spark, landing, ledger, checkpoint, files_per_batch=1))
    assert spark.table("dw.fact_app_events").count() == raw.where("line_no < 2000").count()
    events.run_to_end(events.start_clickstream_load(spark, landing, ledger, checkpoint, files_per_batch=1))
    # Replaying a batch (as after a stop before the stream's own commit) adds nothing.
    events.load_batch(ledger, spark.read.schema(schemas.CLICKSTREAM_RAW).parquet(f"{landing}/slice=01"), 1)

    def check():
        users = clickstream.build_users(raw)
        for stored, built in (
            (spark.table("dw.dim_user"), users.table()),
            (spark.table("dw.fact_app_events"), clickstream.fact_app_events(raw, users)),
        ):
            assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0

    check()
    # A session that has lost its catalog finds the stored batches by their folders.
    for table in ledger.tables:
        spark.sql(f"DROP TABLE {ledger.store}.{table}")
    events.clickstream_ledger(spark, "replayed")
    check()


def test_a_batch_reads_only_the_buckets_of_its_users(spark):
    # Made-up events: 200 users first, then two of them and a new one.
    rows = lambda users, first: spark.createDataFrame(
        [{"line_no": first + i, "user_id": u} for i, u in enumerate(users)], schemas.CLICKSTREAM_RAW)
    ledger = events.clickstream_ledger(spark, "buckets")
    events.load_batch(ledger, rows([f"u{i}" for i in range(200)], 1), 0)
    parts = [r[0] for r in spark.sql("SELECT pmod(hash(u), 64) FROM VALUES ('u3'), ('u7'), ('new') AS t(u)").distinct().collect()]
    read = ledger.read("dim_user", parts).select(F.input_file_name()).distinct().count()
    assert 1 <= read <= len(parts) < ledger.read("dim_user").select(F.input_file_name()).distinct().count()
    events.load_batch(ledger, rows(["u3", "new", "u7"], 201), 1)
    keys = [r.user_sk for r in spark.table("dw.fact_app_events").where("user_sk in ('CLK_U4', 'CLK_U8', 'CLK_U201')").collect()]
    assert sorted(keys) == ["CLK_U201", "CLK_U4", "CLK_U4", "CLK_U8", "CLK_U8"]
