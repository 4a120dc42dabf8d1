import glob
import os
import shutil

from quire import schemas
from quire.operators import ledger as led
from quire.store import Store
from quire.streaming import jobs, sources
from tests.conftest import sf


def stage(spark, table, order, folder, files):
    spark.read.parquet(table).repartitionByRange(files, *order).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def feed(files, inbox, a, b):
    os.makedirs(inbox, exist_ok=True)
    for i in range(a, b):
        dst = os.path.join(inbox, f"{i:04d}.parquet")
        shutil.copy(files[i], dst)
        os.utime(dst, (1_700_000_000 + i,) * 2)


def test_stream_ledger_equals_fold_across_restart(spark, workdir):
    root = sf("sf0.01")
    files = stage(spark, f"{root}/ledger_events.parquet", ["seq"], os.path.join(workdir, "staged"), 5)
    inbox, out, ck = (os.path.join(workdir, x) for x in ("inbox", "out", "ck"))
    feed(files, inbox, 0, 2)
    jobs.stream_ledger(sources.event_stream(spark, inbox), out, ck).awaitTermination()
    feed(files, inbox, 2, len(files))
    jobs.stream_ledger(sources.event_stream(spark, inbox), out, ck).awaitTermination()
    streamed = sorted(map(tuple, jobs.stream_ledger_view(spark, out).collect()))
    batch = sorted(map(tuple, led.fold_ledger(spark.read.schema(schemas.LEDGER_EVENTS).parquet(f"{root}/ledger_events.parquet")).collect()))
    assert streamed == batch


def test_stream_quarantine_has_no_duplicates(spark, workdir):
    root = sf("sf0.01")
    files = stage(spark, f"{root}/work_messages.parquet", ["received_at"], os.path.join(workdir, "staged"), 4)
    inbox, out, ck = (os.path.join(workdir, x) for x in ("inbox", "out", "ck"))
    feed(files, inbox, 0, 2)
    jobs.stream_quarantine_messages(sources.message_stream(spark, inbox), out, ck).awaitTermination()
    feed(files, inbox, 2, len(files))
    jobs.stream_quarantine_messages(sources.message_stream(spark, inbox), out, ck).awaitTermination()
    got = jobs.stream_quarantine_view(spark, out)
    assert got.count() == got.select("message_id").distinct().count()
    from quire.plans import intake

    assert sorted(r["message_id"] for r in got.collect()) == sorted(
        r["message_id"] for r in intake.quarantine_invalid_messages(spark, root).collect()
    )


def test_stream_dead_letters_equal_batch(spark, workdir):
    root = sf("sf0.01")
    files = stage(spark, f"{root}/worker_reports.parquet", ["ts"], os.path.join(workdir, "staged"), 4)
    inbox, out, ck = (os.path.join(workdir, x) for x in ("inbox", "out", "ck"))
    msgs = spark.read.schema(schemas.WORK_MESSAGES).parquet(f"{root}/work_messages.parquet")
    feed(files, inbox, 0, len(files))
    jobs.stream_dead_letters(sources.report_stream(spark, inbox), msgs, out, ck).awaitTermination()
    from quire.operators import routing as rt

    batch = rt.dead_letters(spark.read.schema(schemas.WORKER_REPORTS).parquet(f"{root}/worker_reports.parquet"), msgs)
    assert sorted(map(tuple, jobs.stream_dead_letters_view(spark, out).collect())) == sorted(map(tuple, batch.collect()))


def test_events_land_in_place_however_late(spark, workdir):
    # Invented events: b only ever starts; a gets a page two months late and then an early done.
    rows = [
        ("a", "start", None, None, "2026-09-01 00:00:00", 1), ("a", "page", 2, None, "2026-09-02 00:00:00", 2),
        ("b", "start", None, None, "2026-09-01 00:00:00", 3), ("a", "fail", None, "boom", "2026-11-20 00:00:00", 4),
        ("a", "page", 4, None, "2026-09-03 00:00:00", 5), ("a", "done", 6, None, "2026-11-01 00:00:00", 6),
    ]
    events = spark.createDataFrame(rows, "s3_key string, kind string, n bigint, error string, ts string, seq bigint")
    events = events.withColumn("ts", events.ts.cast("timestamp"))
    inbox, out, ck = (os.path.join(workdir, x) for x in ("inbox", "out", "ck"))
    for seq in range(1, 7):
        events.where(f"seq = {seq}").coalesce(1).write.mode("append").parquet(inbox)
    for start, view, columns in (
        (jobs.stream_ledger, jobs.stream_ledger_view, ["s3_key", "status", "attempts", "pages_processed"]),
        (jobs.stream_page_progress, jobs.stream_page_progress_view, ["s3_key", "pages_processed", "page_events"]),
    ):
        start(sources.event_stream(spark, inbox, 1), out + start.__name__, ck + start.__name__).awaitTermination()
        # An update writes the one minute that it touches, whatever else the key has.
        written = spark.read.parquet(out + start.__name__).groupBy("batch_id").count()
        assert [r["count"] for r in written.collect()] == [1] * 6
        got = sorted(map(tuple, view(spark, out + start.__name__).select(columns).collect()))
        if start is jobs.stream_ledger:
            assert got == sorted(map(tuple, led.fold_ledger(events).select(columns).collect()))
            assert got == [("a", "done", 0, 6), ("b", "processing", 0, 0)]
        else:
            assert got == [("a", 6, 2), ("b", 0, 0)]


def test_json_message_files_stream_like_the_table(spark, workdir):
    from quire.sources import read_messages

    root = sf("sf0.01")
    table = read_messages(spark, root)
    inbox = os.path.join(workdir, "json")
    table.repartition(3).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(inbox)
    assert sorted(map(tuple, read_messages(spark, inbox, fmt="json").collect())) == sorted(map(tuple, table.collect()))
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    stream = sources.message_stream(spark, inbox, files_per_trigger=1, fmt="json")
    q = stream.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"]]) >= 2
    got = spark.read.schema(schemas.WORK_MESSAGES).parquet(out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.collect()))


def test_returned_messages_are_taken_up_once_when_due(spark, workdir):
    store = Store(spark, workdir)

    def give_back(rows, **facts):
        batch = store.begin()
        # Made-up messages: (id, next delivery, due).
        values = ", ".join(f"('{m}', 'q', 'k', {n}, timestamp'2026-01-01', timestamp'{due}', timestamp'{due}')" for m, n, due in rows)
        names = "message_id, queue, body, receive_count, sent_at, received_at, eligible_at"
        batch.write("retries", spark.sql(f"SELECT * FROM VALUES {values} AS t({names})"))
        batch.commit("messages", **facts)
        return batch.id

    def due():
        rows, batches = jobs._due_messages(store)
        return sorted((r["message_id"], r["receive_count"]) for r in rows.collect()) if batches else [], batches

    assert due() == ([], [])
    first = give_back([("a", 2, "2026-02-01"), ("b", 2, "2026-02-01")])
    later = give_back([("b", 3, "2999-01-01")])
    assert due() == ([("a", 2)], [first])
    store.fold()
    assert due() == ([("a", 2)], [first])
    again = give_back([("a", 3, "2026-03-01")], taken_up=[first])
    assert due() == ([("a", 3)], [again]) and store.returned() == [later, again]
