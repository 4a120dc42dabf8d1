"""Tries, message packing, page texts and refreshed documents, checked against plain Python over the same tables."""

import collections
import random

import pytest

from quire import sources
from quire.functions import pdf
from quire.operators import enqueue
from quire.operators import messages as msg
from quire.plans import documents, ingest, intake
from quire.store import Store
from tests.conftest import sf
from tests.test_consistency import page_count, table


def greedy(keys, max_keys, max_bytes):
    out = []
    for key in sorted(keys, key=lambda k: k.encode()):
        size = len(key.encode()) + 3
        if not out or len(out[-1][0]) >= max_keys or out[-1][1] + size > max_bytes:
            out.append(([], 13))
        out[-1] = (out[-1][0] + [key], out[-1][1] + size)
    return [(i, keys, size) for i, (keys, size) in enumerate(out)]


@pytest.mark.parametrize("range_keys,max_keys,max_bytes", [(500_000, 7, 400), (23, 7, 400), (3, 10, 300), (40, 1000, 90)])
def test_keys_are_packed_as_one_by_one(spark, monkeypatch, range_keys, max_keys, max_bytes):
    monkeypatch.setattr(enqueue, "RANGE_KEYS", range_keys)
    draw = random.Random(range_keys)
    keys = {"".join(draw.choice("abé/漢😀\"") for _ in range(draw.choice([1, 5, 20, 60]))) for _ in range(400)}
    df = spark.createDataFrame([(k,) for k in [*keys, *list(keys)[:50], None]], "s3_key string")
    got = enqueue.pack_keys(df, max_keys, max_bytes).orderBy("message_seq").collect()
    assert [tuple(r) for r in got] == greedy(keys, max_keys, max_bytes)
    assert enqueue.pack_keys(df.limit(0), max_keys, max_bytes).count() == 0


def test_enqueued_messages_name_every_key_that_is_not_done(spark, workdir):
    root = sf("sf0.01")
    got = intake.enqueue_inventory(spark, root, max_keys=100, max_bytes=4096, out_dir=workdir).orderBy("message_seq").collect()
    done = {r["s3_key"] for r in table(root, "ledger_snapshot") if r["status"] == "done"}
    keys = {r["key"] for r in table(root, "inventory")} - done
    assert [tuple(r) for r in got] == greedy(keys, 100, 4096)
    written = sources.read_messages(spark, f"{workdir}/messages", fmt="json")
    assert {r["s3_key"] for r in msg.requested_keys(written).collect()} == keys


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_texts(spark, workdir, name):
    got = documents.extract_page_text(spark, sf(name), workdir).collect()
    want, failed = [], 0
    for r in table(sf(name), "source_objects"):
        if page_count(r["content"])[1] is None:
            texts = [bytes.fromhex(t.decode()).decode() for t in pdf.page_texts(r["content"])]
            want += [(r["s3_key"], i, t) for i, t in enumerate(texts, 1)]
        else:
            failed += 1
    assert sorted(map(tuple, got)) == sorted(want)
    assert spark.read.parquet(f"{workdir}/document_errors.parquet").count() == failed


def test_changed_documents_are_refreshed_once(spark, workdir):
    root = sf("sf0.01")
    done = {r["s3_key"]: r for r in table(root, "ledger_snapshot") if r["status"] == "done"}
    want = {}
    for r in table(root, "source_objects"):
        old = done.get(r["s3_key"])
        if old and r["last_modified"] > old["last_updated"]:
            pages, error = page_count(r["content"])
            want[r["s3_key"]] = ("failed" if error else "success", old["total_pages"], pages)
    assert want
    # The documents' first version: every page of them is in an earlier batch.
    objects, snapshot = sources.read_source_objects(spark, root), sources.read_ledger_snapshot(spark, root)
    store = Store(spark, workdir)
    batch = store.begin()
    ingest.ingest_keys(batch, objects, objects, limit_bytes=262144)
    batch.commit("first")
    batch = store.begin()
    batch.write("ledger", snapshot)
    batch.commit("ledger")
    got = ingest.refresh_changed_documents(spark, root, workdir, 262144).collect()
    assert {r["s3_key"]: (r["status"], r["old_pages"], r["pages"]) for r in got} == want
    assert all((r["error"] is not None) == (r["status"] == "failed") for r in got)
    pages = store.pages()
    found = collections.Counter(r["doc_id"] for r in pages.select("doc_id").collect())
    assert {k: found[k] for k in want} == {k: v[2] or 0 for k, v in want.items()}
    assert pages.select("doc_id", "page_number").distinct().count() == pages.count()
    states = {r["s3_key"]: r for r in store.ledger().collect()}
    assert all(states[k]["status"] == ("done" if v[0] == "success" else "failed") for k, v in want.items())
    assert ingest.refresh_changed_documents(spark, root, workdir, 262144).count() == 0
