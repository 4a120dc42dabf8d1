import datetime as dt
import glob
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire import schemas
from quire.functions import pdf
from quire.operators import packing as pk
from quire.operators import pages
from quire.plans import documents, ingest
from quire.sources.files import claim_name
from quire.store import Store
from tests.conftest import sf

RUN = "2026-12-01T00:00:00Z"


def test_split_round_trip_keeps_page_text(spark):
    root = sf("sf0.01")
    source = {r["s3_key"]: r["content"] for r in spark.read.parquet(f"{root}/source_objects.parquet").collect()}
    records = documents.page_records(spark, root).collect()
    by_doc = {}
    for r in records:
        by_doc.setdefault(r["doc_id"], []).append(r)
    for doc, rows in by_doc.items():
        rows.sort(key=lambda r: r["page_number"])
        assert [r["page_number"] for r in rows] == list(range(len(rows)))
        want = pdf.page_texts(source[doc])
        got = [pdf.page_texts(gzip.decompress(r["page_bytes"]))[0] for r in rows]
        assert got == want
    counts = {r["s3_key"]: r for r in documents.count_pages(spark, root).collect()}
    for key, r in counts.items():
        if r["error"] is None:
            assert r["total_pages"] == len(by_doc.get(key, []))
        else:
            assert key not in by_doc and r["total_pages"] is None


def test_pages_by_source_adds_up(spark):
    root = sf("sf0.01")
    counts = documents.counts_not_done(
        spark.read.parquet(f"{root}/source_objects.parquet"), spark.read.parquet(f"{root}/ledger_snapshot.parquet")
    )
    by_bucket = {r["bucket"]: r for r in documents.pages_by_source(spark, root).collect()}
    assert sum(r["documents"] for r in by_bucket.values()) == counts.count()
    assert sum(r["failed"] for r in by_bucket.values()) == counts.where(F.col("error").isNotNull()).count()


def test_parts_one_file_each_and_within_limit(spark, workdir):
    root = sf("sf0.01")
    limit = 262144
    parts = documents.pack_parts(spark, root, limit_bytes=limit, out_dir=workdir).collect()
    files = glob.glob(os.path.join(workdir, "parts", "batch_id=0", "lane=0", "part_seq=*", "*.parquet"))
    assert len(files) == len(parts)
    for f in files:
        assert pq.read_schema(f).names == ["doc_id", "page_number", "s3_source", "page_bytes"]
    parts.sort(key=lambda r: r["part_seq"])
    assert [r["part_seq"] for r in parts] == list(range(len(parts)))
    for r in parts[:-1]:
        assert r["est_bytes"] >= limit
    written = pk.read_parts(spark, os.path.join(workdir, "parts", "batch_id=0"))
    assert written.count() == sum(r["rows"] for r in parts)
    assert written.select("doc_id", "page_number").distinct().count() == written.count()


def test_ingest_batch_rerun_adds_no_pages(spark, workdir):
    root = sf("sf0.001")
    store = Store(spark, workdir)
    first = ingest.ingest_batch(spark, root, out_root=workdir, limit_bytes=4096, run_ts=RUN)
    outcomes = {r["s3_key"]: r for r in first.collect()}
    pages = store.pages().count()
    assert pages == sum(r["pages"] or 0 for r in outcomes.values()) > 0
    # a later run sees what the first one finished and skips it
    later = {r["s3_key"]: r for r in ingest.ingest_batch(spark, root, out_root=workdir, limit_bytes=4096, run_ts=RUN).collect()}
    assert all(later[k]["status"] == ("failed" if r["status"] == "failed" else "skipped") for k, r in outcomes.items())
    assert store.pages().count() == pages
    registry = store.registry()
    assert registry.count() == store.read("part_list").count() == registry.select("s3_key").distinct().count() > 0
    assert {r["part_key"] for r in store.pages().select("part_key").distinct().collect()} == {r["s3_key"] for r in registry.collect()}
    events = store.read("ledger_events").where(F.col("batch_id") == 0)
    assert events.where(F.col("kind") == "done").count() == sum(r["status"] == "success" for r in outcomes.values())


def test_a_run_that_stopped_shows_nothing_and_is_made_good(spark, workdir, monkeypatch):
    root = sf("sf0.001")
    store = Store(spark, workdir)

    def stop(*args):
        raise RuntimeError("stopped")

    # Made up for the test: the first run stops once its parts are written, the second before it is committed.
    for name in ("_write_states", "ingest_keys"):
        with monkeypatch.context() as m:
            m.setattr(ingest, name, stop)
            with pytest.raises(RuntimeError):
                ingest.backfill_inventory(spark, root, out_root=workdir, limit_bytes=4096, run_ts=RUN)
    assert os.path.isdir(os.path.join(workdir, "parts", "batch_id=0"))
    assert store.pages().count() == 0 and store.registry().count() == 0 and store.batches() == []
    out = ingest.backfill_inventory(spark, root, out_root=workdir, limit_bytes=4096, run_ts=RUN)
    assert store.batches() == [2]
    assert store.pages().count() == out.agg(F.sum("pages")).collect()[0][0]


def made_up_messages(spark, *bodies):
    """Work messages made up for a test, one for each body."""
    rows = [(f"m{i}", "q", body, 1) for i, body in enumerate(bodies)]
    at = F.lit(RUN).cast("timestamp")
    messages = spark.createDataFrame(rows, "message_id string, queue string, body string, receive_count int")
    return messages.withColumn("sent_at", at).withColumn("received_at", at)


def document(text, day):
    from tests import pdfs

    content = pdfs.simple(text) if text else b"broken"
    return ("a.pdf", "b", bytearray(content), dt.datetime(2026, 12, day, tzinfo=dt.timezone.utc))


def test_a_failed_refresh_keeps_the_old_pages_until_a_good_object_comes(spark, workdir):
    out, schema = os.path.join(workdir, "out"), "s3_key string, bucket string, content binary, last_modified timestamp"
    store = Store(spark, out)

    def tables(name, row):
        root = os.path.join(workdir, name)
        spark.createDataFrame([row], schema).write.parquet(f"{root}/source_objects.parquet")
        made_up_messages(spark, "a.pdf").write.parquet(f"{root}/work_messages.parquet")
        for empty in ("ledger_snapshot", "part_registry"):
            spark.createDataFrame([], schemas.TABLES[empty]).write.parquet(f"{root}/{empty}.parquet")
        return root

    first = ingest.ingest_batch(spark, tables("first", document(["one", "two"], 1)), out, run_ts=RUN)
    assert [r["status"] for r in first.collect()] == ["success"]
    refreshed = ingest.refresh_changed_documents(spark, tables("broken", document(None, 2)), out, run_ts="2026-12-03T00:00:00Z")
    assert [r["status"] for r in refreshed.collect()] == ["failed"] and store.pages().count() == 2
    good = tables("good", document(["new"], 4))
    assert [r["status"] for r in ingest.ingest_batch(spark, good, out, run_ts="2026-12-05T00:00:00Z").collect()] == ["success"]
    assert store.pages().count() == 1
    assert ingest.refresh_changed_documents(spark, good, out).count() == 0
    # A withdrawn document has no pages and is ingested again once it is listed again.
    listing = spark.createDataFrame([("b", "a.pdf", None, dt.datetime(2026, 12, 4, tzinfo=dt.timezone.utc), None, None)], schemas.INVENTORY)
    objects = spark.read.parquet(f"{good}/source_objects.parquet")
    for rows, action, pages in ((listing.limit(0), "gone", 0), (listing, "new", 1), (listing, "kept", 1)):
        assert [r["action"] for r in ingest.sync_listing(spark, rows, objects, None, None, out).collect()] == [action]
        assert store.pages().count() == pages


def test_late_batches_and_folds(spark, workdir):
    store = Store(spark, workdir)
    claim_name(spark, os.path.join(workdir, "batches", "000599", "000599999.begun"))
    objects = spark.createDataFrame([document(["x"], 1)], "s3_key string, bucket string, content binary, last_modified timestamp")
    for _ in range(2):
        batch = store.begin()
        ingest.ingest_keys(batch, objects, objects)
        batch.commit("test", epochs={"stream": batch.id})
        assert store.fold().count() == 1
    assert store.batches() == [600_000, 600_001, 600_002, 600_003] and store.epochs() == {"stream": 600_002}
    assert store.read("outcomes").orderBy("batch_id").select("status").collect() == [("success",), ("skipped",)]
    # Only the last fold is read from now on.
    assert {int(f.split("batch_id=")[1].split("/")[0]) for f in store._changes("ledger").inputFiles()} == {600_003}


def test_pdf_work_runs_on_the_scan_without_moving_bytes(spark, workdir):
    root = sf("sf0.01")
    cores = spark.sparkContext.defaultParallelism
    spread_out = os.path.join(workdir, "objects")
    spark.read.parquet(f"{root}/source_objects.parquet").repartition(cores * 2).write.parquet(spread_out)
    objects = spark.read.parquet(spread_out)
    keys = spark.read.parquet(f"{root}/source_objects.parquet").select("s3_key").limit(50)
    counted = documents.counts_for(objects, keys)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("MapInArrow"):]
    # Between the PDF kernel and the object scan there is only the broadcast key filter.
    assert "Exchange hashpartitioning" not in below.split("FileScan parquet")[0]
    assert "BroadcastHashJoin" in below


def test_manifest_lines_are_raw_utf8_and_appended(spark, workdir):
    import glob as globmod

    records = spark.createDataFrame(
        [("archivo/año/受領.pdf", 0, "s3://b/x", b"\x1f\x8b"), ("plain.pdf", 2, "s3://b/y", b"\x1f\x8b")],
        "doc_id string, page_number bigint, s3_source string, page_bytes binary",
    )
    lines = documents.manifest_lines(records, F.lit("2026-12-01T00:00:00Z").cast("timestamp"))
    target = os.path.join(workdir, "manifest")
    for run in ("run=a", "run=b"):
        lines.write.mode("append").option("ignoreNullFields", "false").json(os.path.join(target, run))
    raw = b"".join(open(f, "rb").read() for f in globmod.glob(os.path.join(target, "*", "*.json")))
    assert "archivo/año/受領.pdf".encode("utf-8") in raw and b"\\u" not in raw
    assert raw.count(b"\n") == 4
    got = sorted((r["s3_key"], r["page"], r["ts"]) for r in spark.read.json(os.path.join(target, "run=a")).collect())
    assert got == [("archivo/año/受領.pdf", 1, "2026-12-01T00:00:00.000000Z"), ("plain.pdf", 3, "2026-12-01T00:00:00.000000Z")]


@pytest.mark.parametrize("strategy", [0, 1, 2])
def test_counts_not_done_same_for_every_strategy(spark, strategy, monkeypatch):
    """Broadcast done keys, broadcast not-done keys, or count everything: same result."""
    root = sf("sf0.01")
    objects = spark.read.parquet(f"{root}/source_objects.parquet")
    ledger = spark.read.parquet(f"{root}/ledger_snapshot.parquet")
    want = sorted(map(tuple, documents.counts_not_done(objects, ledger).collect()))
    calls = []

    def choose(df, *args, **kwargs):
        calls.append(1)
        return len(calls) == strategy + 1

    monkeypatch.setattr(documents, "broadcastable", choose)
    got = sorted(map(tuple, documents.counts_not_done(objects, ledger).collect()))
    assert got == want


def test_manifest_time_is_utc_in_any_session_zone(spark):
    records = spark.createDataFrame([("a.pdf", 0, "s3://b/a.pdf", b"")], "doc_id string, page_number bigint, s3_source string, page_bytes binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = documents.manifest_lines(records, F.lit("2026-12-01T00:00:00Z").cast("timestamp")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got[0]["ts"] == "2026-12-01T00:00:00.000000Z"


def test_lanes_write_one_file_per_lane_and_part(spark, workdir):
    root = sf("sf0.001")
    rows = documents.materialize_split(spark.read.parquet(f"{root}/source_objects.parquet"), os.path.join(workdir, "s"))
    records = pages.page_records(pages.pages_of(rows), "payload_bytes")
    batch, _ = documents.pack(records, workdir, batch_id=3, limit_bytes=8192, lanes=3)
    files = glob.glob(os.path.join(batch, "lane=*", "part_seq=*", "*.parquet"))
    folders = {os.path.dirname(f) for f in files}
    assert len(files) == len(folders) > 3
    back = pk.read_parts(spark, batch)
    assert back.count() == records.count() == back.select("doc_id", "page_number").distinct().count()
    per_doc = back.groupBy("doc_id").agg(F.count_distinct("lane").alias("lanes")).collect()
    assert all(r["lanes"] == 1 for r in per_doc)


def test_round_trip_takes_up_only_unfinished_documents(spark, workdir):
    root = sf("sf0.001")
    times = ("2027-01-01T00:00:00Z", "2027-01-02T00:00:00Z")
    last = {r["s3_key"]: r for r in ingest.ledger_round_trip(spark, root, times, workdir, 65536).collect()}
    first, second = (
        {r["s3_key"]: r["status"] for r in Store(spark, workdir).read("outcomes").where(F.col("batch_id") == i).collect()}
        for i in Store(spark, workdir).batches("messages")
    )
    assert set(first.values()) == {"success", "failed", "skipped"}
    for key, status in first.items():
        assert second[key] == ("failed" if status == "failed" else "skipped")
        assert last[key]["status"] == ("failed" if status == "failed" else "done")
