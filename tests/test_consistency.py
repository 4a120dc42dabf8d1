import datetime as dt
"""Jobs without reference SQL, checked against straightforward Python over the same tables."""

import gzip
import os

import pyarrow.parquet as pq
import pytest

from quire.functions import pdf
from quire.plans import documents, ingest, intake
from quire.streaming import jobs, sources as streams
from tests.conftest import sf
from tests.test_messages import brute_resolve
from tests.test_streaming import feed, stage

RUN = "2026-12-01T00:00:00Z"


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def first_bodies(root):
    first = {}
    for r in table(root, "work_messages"):
        k = (r["received_at"], r["body"])
        if r["message_id"] not in first or k < first[r["message_id"]]:
            first[r["message_id"]] = k
    return {m: b for m, (_, b) in first.items()}


def requested(root):
    keys = set()
    for body in first_bodies(root).values():
        ks, valid = brute_resolve(body)
        if valid:
            keys.update(ks)
    return keys


def page_count(content):
    try:
        return pdf.count_pages(content), None
    except pdf.PdfError as e:
        return None, str(e)


def expected_outcomes(root, keys):
    objects = {r["s3_key"]: r["content"] for r in table(root, "source_objects")}
    done = {r["s3_key"] for r in table(root, "ledger_snapshot") if r["status"] == "done"}
    out = {}
    for k in keys:
        if k in done:
            out[k] = ("skipped", None, "already_done", False)
        elif k not in objects:
            out[k] = ("failed", None, None, True)
        else:
            n, err = page_count(objects[k])
            out[k] = ("failed", None, None, True) if err else ("success", n, None, False)
    return out


def as_outcomes(df):
    return {r["s3_key"]: (r["status"], r["pages"], r["reason"], r["error"] is not None) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_document_outcomes(spark, name):
    root = sf(name)
    assert as_outcomes(documents.document_outcomes(spark, root)) == expected_outcomes(root, requested(root))


def test_ingest_and_backfill_outcomes(spark, workdir):
    root = sf("sf0.01")
    got = as_outcomes(ingest.ingest_batch(spark, root, out_root=os.path.join(workdir, "a"), limit_bytes=262144, run_ts=RUN))
    assert got == expected_outcomes(root, requested(root))
    listed = {r["key"] for r in table(root, "inventory")}
    got = as_outcomes(ingest.backfill_inventory(spark, root, out_root=os.path.join(workdir, "b"), limit_bytes=262144, run_ts=RUN))
    assert got == expected_outcomes(root, listed)


def test_reingest_unfinished(spark, workdir):
    root = sf("odd")
    snap = {r["s3_key"]: r for r in table(root, "ledger_snapshot")}
    objects = {r["s3_key"]: r["content"] for r in table(root, "source_objects")}
    expected = {}
    for k, c in objects.items():
        s = snap.get(k)
        if s and s["status"] == "done":
            continue
        n, err = page_count(c)
        expected[k] = ("failed" if err else "success", n, (s["attempts"] if s else None) or 0, err is not None)
    got = {
        r["s3_key"]: (r["status"], r["pages"], r["prior_attempts"], r["error"] is not None)
        for r in ingest.reingest_unfinished(spark, root, out_root=workdir, limit_bytes=262144, run_ts=RUN).collect()
    }
    assert got == expected


def test_key_lookups(spark):
    root = sf("odd")
    keys = requested(root)
    snap = {r["s3_key"]: r for r in table(root, "ledger_snapshot")}
    objects = {r["s3_key"]: r["content"] for r in table(root, "source_objects")}
    state = {r["s3_key"]: (r["found"], r["status"], r["attempts"]) for r in intake.lookup_state(spark, root).collect()}
    assert state == {k: (k in snap, snap[k]["status"] if k in snap else None, snap[k]["attempts"] if k in snap else None) for k in keys}
    skips = {r["s3_key"]: (r["skipped"], r["reason"]) for r in intake.skip_done(spark, root).collect()}
    done = {k for k, r in snap.items() if r["status"] == "done"}
    assert skips == {k: (k in done, "already_done" if k in done else None) for k in keys}
    fetched = {r["s3_key"]: (r["found"], r["content"]) for r in intake.fetch_documents(spark, root).collect()}
    assert fetched == {k: (k in objects, objects.get(k)) for k in keys}
    missing = {r["s3_key"] for r in intake.missing_objects(spark, root).collect()}
    assert missing == {k for k in keys if k not in objects}


def test_split_uris(spark):
    root = sf("sf0.01")
    got = {r["uri"]: (r["bucket"], r["key"]) for r in intake.split_uris(spark, root).collect()}
    for uri, (b, k) in got.items():
        rest = uri[5:] if uri.startswith("s3://") else uri
        head, sep, tail = rest.partition("/")
        assert (b, k) == (head, tail)
    assert set(got) == requested(root)


def test_page_size_profile_and_manifest(spark):
    root = sf("sf0.01")
    objects = table(root, "source_objects")
    prof = {r["bucket"]: r for r in documents.page_size_profile(spark, root).collect()}
    expected = {}
    for o in objects:
        n, err = page_count(o["content"])
        if err is None and n:
            d, p, m = expected.get(o["bucket"], (0, 0, 0))
            expected[o["bucket"]] = (d + 1, p + n, max(m, n))
    assert {b: (r["documents"], r["pages"], r["max_pages"]) for b, r in prof.items()} == expected
    lines = documents.append_manifest(spark, root, run_ts=RUN).collect()
    assert {r["ts"] for r in lines} == {"2026-12-01T00:00:00.000000Z"}
    assert sum(p for _, p, _ in expected.values()) == len(lines)
    assert min(r["page"] for r in lines) == 1


def test_stream_progress_and_redelivered(spark, workdir):
    root = sf("odd")
    events = table(root, "ledger_events")
    by = {}
    for e in events:
        by.setdefault(e["s3_key"], {})[e["seq"]] = e
    expected = {}
    for k, es in by.items():
        pages = count = 0
        for e in sorted(es.values(), key=lambda e: (e["ts"], e["seq"])):
            if e["kind"] == "page":
                pages += e["n"] or 0
                count += 1
            if e["kind"] == "done":
                break
        expected[k] = (pages, count)
    files = stage(spark, os.path.join(root, "ledger_events.parquet"), ["seq"], os.path.join(workdir, "ev"), 3)
    feed(files, os.path.join(workdir, "in"), 0, len(files))
    jobs.stream_page_progress(streams.event_stream(spark, os.path.join(workdir, "in")), os.path.join(workdir, "out"),
                              os.path.join(workdir, "ck")).awaitTermination()
    got = {r["s3_key"]: (r["pages_processed"], r["page_events"]) for r in jobs.stream_page_progress_view(spark, os.path.join(workdir, "out")).collect()}
    assert got == expected

    done = {r["s3_key"] for r in table(root, "ledger_snapshot") if r["status"] == "done"}
    counts = {}
    for r in table(root, "work_messages"):
        ks, valid = brute_resolve(r["body"])
        for k in ks if valid else []:
            if k in done:
                counts[k] = counts.get(k, 0) + 1
    files = stage(spark, os.path.join(root, "work_messages.parquet"), ["received_at"], os.path.join(workdir, "m"), 3)
    feed(files, os.path.join(workdir, "min"), 0, len(files))
    snapshot = spark.read.parquet(os.path.join(root, "ledger_snapshot.parquet"))
    jobs.stream_skip_redelivered(streams.message_stream(spark, os.path.join(workdir, "min")), snapshot,
                                 os.path.join(workdir, "mout"), os.path.join(workdir, "mck")).awaitTermination()
    got = {r["s3_key"]: r["deliveries"] for r in jobs.stream_skip_redelivered_view(spark, os.path.join(workdir, "mout")).collect()}
    assert got == counts


def test_compressed_pages_decompress_to_split_pages(spark):
    root = sf("sf0.001")
    raw = {(r["s3_key"], r["page_number"]): r["page_pdf"] for r in documents.split_pages(spark, root).collect()}
    packed = {(r["s3_key"], r["page_number"]): r["page_bytes"] for r in documents.compress_pages(spark, root).collect()}
    assert raw.keys() == packed.keys()
    assert all(gzip.decompress(packed[k]) == v for k, v in raw.items())


def test_compress_operator_on_split_pages(spark):
    from quire.operators import pages as pg

    objects = spark.read.parquet(os.path.join(sf("sf0.001"), "source_objects.parquet"))
    split = pg.split_pages(objects)
    packed = pg.compress_pages(split).collect()
    raw = {(r["s3_key"], r["page_number"]): r["page_pdf"] for r in split.collect()}
    assert len(packed) == len(raw)
    for r in packed:
        assert gzip.decompress(r["page_bytes"]) == raw[(r["s3_key"], r["page_number"])]
        assert r["page_bytes"][4:8] == b"\x00\x00\x00\x00"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_due_retries_are_ingested_and_settled(spark, workdir, name):
    root = sf(name)
    deliveries = {}
    for r in table(root, "worker_reports"):
        count = 1 if r["receive_count"] is None else r["receive_count"]
        deliveries.setdefault(r["message_id"], {}).setdefault(count, []).append((r["ts"], bool(r["ok"])))
    keys = {r["message_id"]: set(r["keys"]) for r in intake.resolve_keys(spark, root).where("valid").collect()}
    outcomes = expected_outcomes(root, requested(root))
    limit = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc) - dt.timedelta(seconds=30)
    expected = {}
    for message, by_count in deliveries.items():
        last = max(by_count)
        newest = max(ts.replace(tzinfo=dt.timezone.utc) for ts, _ in by_count[last])
        if last >= 3 or all(ok for _, ok in by_count[last]) or newest > limit or message not in keys:
            continue
        found = [outcomes[k][0] for k in keys[message]]
        verdict = "ack" if "failed" not in found else "dead" if last + 1 >= 3 else "retry"
        expected[message] = (last + 1, *(found.count(s) for s in ("skipped", "success", "failed")), verdict)
    got = ingest.ingest_retries(spark, root, RUN, workdir, limit_bytes=262144).collect()
    assert {r["message_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
