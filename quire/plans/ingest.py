"""Ingestion jobs: messages, listings or the ledger's backlog to page parts in a page store.

One run does, in this order:

1. resolve the keys to ingest and deduplicate them (a key named twice runs once);
2. skip keys whose current ledger state is done;
3. split and gzip the remaining documents once;
4. pack the pages into size-bounded parts and write one file per part;
5. register the parts and write one notification per part;
6. settle each message: write its verdict, dead letters and retries;
7. append ledger events and the new ledger state of every processed key;
8. commit the batch, which shows all of it to readers at once.

A run that stops before its last step changes nothing for readers, and another
run does its work again under a new batch number (see ``quire.store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import sources
from quire.functions.uris import uri_bucket_key
from quire.operators import ledger as led
from quire.operators import messages as msg
from quire.operators import packing as pk
from quire.operators import pages as pg
from quire.operators import registry as reg
from quire.operators import routing as rt
from quire.operators.joins import FEW_KEYS, materialize, restrict
from quire.plans.documents import pack
from quire.session import run_folder, temporary_tables
from quire.sources.objects import ObjectStore
from quire.sources.tables import empty_table
from quire.store import STORED, Batch, Store

OUTCOME = ("s3_key", "status", "pages", "reason", "error")


def run_time(ts: str | None = None) -> Column:
    """The run's time as a literal fixed once on the driver: an ISO time, default now (UTC)."""
    if ts is None:
        ts = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(ts).cast("timestamp")


def ingest_keys(
    batch: Batch,
    keys: DataFrame,
    objects: DataFrame | ObjectStore,
    snapshot: DataFrame | None = None,
    registry: DataFrame | None = None,
    ts: Column | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Ingest a set of keys as part of a batch, which the caller commits; returns one outcome per distinct key.

    ``objects`` is a table of stored objects (s3_key, bucket, content), which is
    scanned for the requested keys, or an ``ObjectStore``, from which only these
    are read. ``snapshot`` is the ledger and ``registry`` the part registry that
    the store began with. ``versions`` (s3_key, last_modified) names documents to
    ingest even if they are done: their new pages replace the old ones, which
    stay if the new version cannot be read.
    """
    spark, store = batch.store.spark, batch.store
    ts = run_time() if ts is None else ts
    k = materialize(keys.select("s3_key").distinct(), "keys")
    known = materialize(store.ledger(snapshot, k), "known")
    done = led.done_keys(known)
    if versions is not None:
        done = done.join(versions, "s3_key", "left_anti")
    todo = materialize(k.join(done, "s3_key", "left_anti"), "todo")

    if isinstance(objects, ObjectStore):
        rows = pg.split_stored(todo, objects)
    else:
        stored = objects.select("s3_key", "bucket", "content")
        rows = pg.document_pages(pg.spread(stored, restrict(stored, todo, "s3_key", few=FEW_KEYS)))
    rows = materialize(rows, "split")
    statuses = pg.statuses_of(rows)
    outcomes = pg.outcomes_from_counts(k, done, statuses)
    outcomes = batch.write("outcomes", outcomes.join(statuses.select("s3_key", "size_bytes"), "s3_key", "left"))

    if statuses.agg(F.sum("total_pages")).collect()[0][0]:
        _write_parts(batch, pg.page_records(pg.pages_of(rows), "payload_bytes"), registry, ts, limit_bytes)
    _write_states(batch, outcomes, known, versions, ts)
    return outcomes.select(*OUTCOME)


def _write_parts(batch: Batch, records: DataFrame, registry: DataFrame | None, ts: Column, limit_bytes: int) -> None:
    """Pack page records (with payload_bytes) into parts, register these and announce them."""
    _, assigned = pack(records, batch.store.root, batch.id, limit_bytes)
    parts = batch.list_parts(assigned)
    existing = empty_table(batch.store.spark, STORED["registry"]) if registry is None else registry
    batch.write("registry", reg.register_parts(parts, existing, ts))
    batch.write("outbox", reg.notify_parts(parts))


def _write_states(batch: Batch, outcomes: DataFrame, known: DataFrame, versions: DataFrame | None, ts: Column) -> None:
    """Append the ledger events of processed documents, their new states and the documents whose pages are replaced.

    ``seq`` grows with the batch and, within a document, with ``ord``: a batch
    has 2**40 numbers, of which each task takes 2**33.
    """
    events = led.events_from_outcomes(outcomes.coalesce(128), ts)
    seq = F.lit(batch.id << 40) + F.monotonically_increasing_id()
    events = batch.write("ledger_events", events.withColumn("seq", seq))
    before = known.join(outcomes.where("status <> 'skipped'"), "s3_key", "left_semi")
    # Documents that were finished once may have pages, also if a later version failed.
    stored = F.col("total_pages").isNotNull()
    if versions is None:
        batch.write("ledger", led.compact_ledger(before, events))
    else:
        # A new version starts anew in the ledger; its failures so far stay counted. It is at least as new as its object.
        times = versions.groupBy("s3_key").agg(F.max("last_modified").alias("last_modified"), F.lit(True).alias("new"))
        before = before.join(times.select("s3_key", "new"), "s3_key", "left")
        blank = {c: F.when(F.col("new").isNull(), F.col(c)) for c in ("status", "pages_processed")}
        states = led.compact_ledger(before.withColumns(blank).drop("new"), events).join(times, "s3_key", "left")
        batch.write("ledger", states.withColumn("last_updated", F.greatest("last_updated", "last_modified")))
        stored = stored | F.col("new")
    again = before.where(stored).join(outcomes.where("status = 'success'"), "s3_key", "left_semi")
    if not again.isEmpty():
        batch.write("replaced", again.select("s3_key"))


def ingest_messages(
    batch: Batch,
    messages: DataFrame,
    objects: DataFrame | ObjectStore,
    snapshot: DataFrame | None = None,
    registry: DataFrame | None = None,
    ts: Column | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    max_retries: int = rt.MAX_RETRIES,
    wait_seconds: float = rt.BACKOFF_SECONDS,
    unreachable: Column | None = None,
) -> DataFrame:
    """Ingest work messages as part of a batch, which the caller commits; returns one outcome per distinct key.

    Besides the outputs of ``ingest_keys`` it writes dead letters (invalid
    messages, and failed keys of deliveries that reached the retry limit) and
    the messages to deliver again after ``wait_seconds``. ``unreachable`` is a
    condition on message_id and receive_count: where it holds, the delivery's
    documents cannot be had, and all its keys fail.
    """
    ts = run_time() if ts is None else ts
    # A message delivered several times in the batch is settled once, by its last delivery.
    deliveries = messages.groupBy("message_id").agg(
        F.max(rt.delivery_count()).alias("receive_count"), F.min("queue").alias("queue"), F.min("sent_at").alias("sent_at")
    )
    resolved = materialize(msg.resolved_bodies(messages).join(deliveries, "message_id"), "resolved")
    lost = F.lit(False) if unreachable is None else F.coalesce(unreachable, F.lit(False))
    work = msg.work_rows(resolved.withColumn("lost", lost), "receive_count", "lost")
    outcomes = ingest_keys(batch, work.where("not lost").select("s3_key"), objects, snapshot, registry, ts, limit_bytes)

    results = work.join(outcomes.select("s3_key", "status"), "s3_key", "left")
    results = results.withColumn("status", F.when(F.col("lost"), "failed").otherwise(F.col("status")))

    def keys(status: str) -> Column:
        return F.count_distinct(F.when(F.col("status") == status, F.col("s3_key")))

    failed = F.when(F.col("status") == "failed", F.struct("pos", "s3_key"))
    settled = results.groupBy("message_id", "receive_count").agg(
        keys("skipped").alias("skipped"),
        keys("success").alias("succeeded"),
        keys("failed").alias("failed"),
        F.transform(F.array_sort(F.collect_list(failed)), lambda e: e.getField("s3_key")).alias("failed_keys"),
    )
    verdict = (
        F.when(F.col("failed") == 0, F.lit("ack"))
        .when(F.col("receive_count") >= max_retries, F.lit("dead"))
        .otherwise(F.lit("retry"))
    )
    settled = batch.write("deliveries", settled.withColumn("verdict", verdict).withColumn("last_ts", ts))
    dead = settled.where("verdict = 'dead'").join(resolved.select("message_id", "body"), "message_id")
    dead = dead.select("message_id", "failed_keys", F.lit(rt.DEAD_REASON).alias("reason"), "body")
    batch.write("dead_letters", msg.quarantine_rows(resolved).unionByName(dead))
    again = settled.where("verdict = 'retry'").select("message_id", (F.col("receive_count") + 1).cast("int").alias("receive_count"))
    if not again.isEmpty():
        due = ts + F.make_interval(secs=F.lit(wait_seconds))
        returned = resolved.drop("receive_count").join(again, "message_id")
        batch.write("retries", returned.withColumns({"received_at": due, "eligible_at": due}))
    return outcomes


def _inputs(spark: SparkSession, root: str, objects: ObjectStore | None) -> tuple:
    """Objects, ledger and registry of a folder of tables; objects from a store if one is given."""
    stored = objects or sources.read_source_objects(spark, root)
    return stored, sources.read_ledger_snapshot(spark, root), sources.read_part_registry(spark, root)


def ingest_batch(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Ingest the work_messages table as one batch; one outcome per distinct key.

    Objects come from the source_objects table, or from ``store`` when given.
    """
    batch = Store(spark, out_root or run_folder(spark, "ingest")).begin()
    with temporary_tables(spark):
        outcomes = ingest_messages(
            batch, sources.read_messages(spark, root), *_inputs(spark, root, store), run_time(run_ts), limit_bytes
        )
        batch.commit("messages")
    return outcomes


def ingest_retries(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Ingest again, as one batch, the messages whose last delivery failed and whose retry is due by ``as_of`` (default now).

    Deliveries are those of the worker_reports table and of earlier batches under
    ``out_root``. A whole message comes back, with the next delivery count; one
    that fails again gets its next retry or, at the limit, a dead letter. Returns
    the verdict and the number of keys by outcome for each message.
    """
    pages = Store(spark, out_root or run_folder(spark, "retries"))
    now = run_time(as_of)
    columns = ["message_id", "receive_count", "verdict", "last_ts"]
    with temporary_tables(spark):
        reported = rt.deliveries(sources.read_worker_reports(spark, root)).select(columns)
        due = rt.due_retries(reported.unionByName(pages.read("deliveries").select(columns)), now)
        messages = sources.read_messages(spark, root).drop("receive_count").join(due, "message_id")
        resolved = msg.resolved_bodies(messages).where("valid").select("message_id")
        retried = materialize(messages.join(resolved, "message_id", "left_semi"), "retried")
        batch = pages.begin()
        ingest_messages(batch, retried, *_inputs(spark, root, store), now, limit_bytes)
        batch.commit("retries")
    settled = pages.read("deliveries").where(F.col("batch_id") == batch.id)
    return settled.select("message_id", "receive_count", "skipped", "succeeded", "failed", "verdict")


def backfill_inventory(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Ingest every key of the object listing (bucket ignored); one outcome per key.

    Objects come from the source_objects table, or from ``store`` when given.
    """
    listing = sources.read_inventory(spark, root).select(F.col("key").alias("s3_key"))
    batch = Store(spark, out_root or run_folder(spark, "backfill")).begin()
    with temporary_tables(spark):
        outcomes = ingest_keys(batch, listing, *_inputs(spark, root, store), run_time(run_ts), limit_bytes)
        batch.commit("listing")
    return outcomes


def reingest_unfinished(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
) -> DataFrame:
    """Re-run every stored document not done; outcome plus prior attempts per document."""
    objects, snapshot, registry = _inputs(spark, root, None)
    pages = Store(spark, out_root or run_folder(spark, "reingest"))
    pending = led.pending_documents(objects, pages.ledger(snapshot))
    batch = pages.begin()
    with temporary_tables(spark):
        outcomes = ingest_keys(batch, pending, objects, snapshot, registry, run_time(run_ts), limit_bytes)
        batch.commit("unfinished")
    prior = led.pending_documents(objects, snapshot).select("s3_key", F.col("attempts").alias("prior_attempts"))
    return outcomes.join(prior, "s3_key").select("s3_key", "status", "pages", "prior_attempts", "error")


def refresh_changed_documents(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
) -> DataFrame:
    """Ingest finished documents again whose object was replaced since; old and new page count of each.

    The ledger then shows a refreshed document as new as its object, so a second
    run leaves it alone. If the new object cannot be read, the document counts as
    failed, its old pages stay, and any later run may take it up again.
    """
    pages = Store(spark, out_root or run_folder(spark, "refresh"))
    objects, snapshot, registry = _inputs(spark, root, None)
    batch = pages.begin()
    finished = pages.ledger(snapshot).where("status = 'done'")
    finished = finished.select("s3_key", "last_updated", F.col("total_pages").alias("old_pages"))
    stored = objects.select("s3_key", "last_modified")
    changed = materialize(stored.join(finished, "s3_key").where("last_modified > last_updated"), "changed")
    with temporary_tables(spark):
        outcomes = ingest_keys(batch, changed, objects, snapshot, registry, run_time(run_ts), limit_bytes, versions=changed)
        batch.commit("refresh")
    return outcomes.join(changed, "s3_key").select("s3_key", "status", "old_pages", "pages", "error")


def ingest_uris(
    spark: SparkSession,
    names: DataFrame,
    objects: DataFrame,
    snapshot: DataFrame | None = None,
    registry: DataFrame | None = None,
    out_root: str | None = None,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
) -> DataFrame:
    """Ingest documents that are named by key or by URI; one outcome per distinct ``name``.

    A name that starts with 's3://' is a URI and means the object of its key in
    its bucket; it fails if the key is stored in another one. Any other name is a
    key as it stands, in whatever bucket. A document with several names is
    ingested once, under its key.
    """
    batch = Store(spark, out_root or run_folder(spark, "uris")).begin()
    given = F.col("name").startswith("s3://")
    parts = uri_bucket_key(F.col("name"))
    with temporary_tables(spark):
        named = names.select("name").distinct().select(
            "name",
            F.when(given, parts.getField("bucket")).alias("bucket"),
            F.when(given, parts.getField("key")).otherwise(F.col("name")).alias("s3_key"),
        )
        held = objects.select("s3_key", F.replace("bucket", F.lit("s3://"), F.lit("")).alias("held_in"))
        named = materialize(named.join(held, "s3_key", "left"), "named")
        elsewhere = F.coalesce(F.col("bucket") != F.col("held_in"), F.lit(False))
        named = named.withColumn("elsewhere", elsewhere)
        outcomes = ingest_keys(batch, named.where("not elsewhere"), objects, snapshot, registry, run_time(run_ts), limit_bytes)
        found = named.join(outcomes, "s3_key", "left")
        there = ~F.col("elsewhere")
        error = F.when(there, F.col("error")).otherwise(F.concat(F.lit("stored in bucket "), "held_in"))
        found = batch.write("names", found.select(
            "name", "s3_key", F.when(there, F.col("status")).otherwise("failed").alias("status"),
            F.when(there, F.col("pages")).alias("pages"), F.when(there, F.col("reason")).alias("reason"), error.alias("error"),
        ))
        batch.commit("uris")
    return found


def withdraw(batch: Batch, keys: DataFrame, known: DataFrame, ts: Column) -> None:
    """Take documents out of the store: their pages are hidden, and they count as withdrawn until they are ingested again."""
    states = known.join(keys.select("s3_key").distinct(), "s3_key", "left_semi")
    none = F.lit(None).cast("bigint")
    states = states.withColumns({"status": F.lit("withdrawn"), "pages_processed": none, "total_pages": none, "last_updated": ts})
    batch.write("ledger", states)
    batch.write("replaced", keys)


def sync_listing(
    spark: SparkSession,
    listing: DataFrame,
    objects: DataFrame | ObjectStore,
    snapshot: DataFrame | None,
    registry: DataFrame | None,
    out_root: str,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
) -> DataFrame:
    """Bring a page store in line with an object listing; (s3_key, action, status) for every key that is listed or done.

    ``action`` is new, changed (listed with a later time than the ledger's), kept
    or gone. New and changed documents are ingested, those gone are withdrawn;
    ``status`` is their outcome. Withdrawals are a batch of their own, after the
    other: a run that stops in between leaves them to the next one.
    """
    store, ts = Store(spark, out_root), run_time(run_ts)
    listed = listing.groupBy(F.col("key").alias("s3_key")).agg(F.max("last_modified").alias("last_modified"))
    ledger = store.ledger(snapshot).where("status = 'done'")
    both = listed.withColumn("listed", F.lit(True)).join(ledger.select("s3_key", "last_updated", "status"), "s3_key", "full")
    action = (
        F.when(F.col("status").isNull(), "new")
        .when(F.col("listed").isNull(), "gone")
        .when(F.col("last_modified") > F.col("last_updated"), "changed")
        .otherwise("kept")
    )
    with temporary_tables(spark):
        actions = materialize(both.select("s3_key", "last_modified", action.alias("action")), "actions")
        batch = store.begin()
        todo = actions.where("action in ('new', 'changed')")
        outcomes = ingest_keys(batch, todo, objects, snapshot, registry, ts, limit_bytes, versions=todo)
        result = batch.write("actions", actions.join(outcomes.select("s3_key", "status"), "s3_key", "left"))
        batch.commit("sync")
        gone = actions.where("action = 'gone'")
        if not gone.isEmpty():
            batch = store.begin()
            withdraw(batch, gone, store.ledger(snapshot, gone), ts)
            batch.commit("withdrawal")
    return result


def repair_parts(
    spark: SparkSession,
    objects: DataFrame | ObjectStore,
    snapshot: DataFrame | None,
    registry: DataFrame | None,
    out_root: str,
    limit_bytes: int = pk.DEFAULT_LIMIT,
    run_ts: str | None = None,
) -> DataFrame:
    """Split finished documents again whose stored pages are not exactly those that the ledger counts.

    One row for each such document: repaired, or failed with an error if its
    object cannot be read; then its pages stay as they were.
    """
    store = Store(spark, out_root)
    batch = store.begin()
    with temporary_tables(spark):
        faults = pk.page_faults(store.pages(), store.ledger(snapshot))
        damaged = materialize(faults.select("s3_key", F.lit(None).cast("timestamp").alias("last_modified")), "damaged")
        outcomes = ingest_keys(batch, damaged, objects, snapshot, registry, run_time(run_ts), limit_bytes, versions=damaged)
        batch.commit("repair")
    status = F.when(F.col("status") == "success", "repaired").otherwise(F.col("status"))
    return outcomes.select("s3_key", status.alias("status"), "error")


def document_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """What the runs of a store did with each document that they were asked for.

    (s3_key, named_runs, processed_runs, status, finished_in, stored_pages):
    ``finished_in`` is the batch that finished it, null if no run did.
    """
    store = Store(spark, out_root)
    runs = store.read("outcomes")
    success = F.col("status") == "success"
    seen = runs.groupBy("s3_key").agg(
        F.count(F.lit(1)).alias("named_runs"),
        F.count_if(F.col("status") != "skipped").alias("processed_runs"),
        F.max_by(F.when(F.col("status") == "failed", "failed").otherwise("done"), "batch_id").alias("status"),
        F.max(F.when(success, F.col("batch_id"))).alias("finished_in"),
    )
    stored = store.pages().groupBy(F.col("doc_id").alias("s3_key")).agg(F.count(F.lit(1)).alias("stored_pages"))
    return seen.join(stored, "s3_key", "left").withColumn("stored_pages", F.coalesce("stored_pages", F.lit(0)))


def ledger_events_from_outcomes(spark: SparkSession, root: str, run_ts: str | None = None, out_root: str | None = None) -> DataFrame:
    """Append the ledger events of a batch over work_messages to the event log and return them."""
    from quire.plans.documents import document_outcomes

    batch = Store(spark, out_root or run_folder(spark, "ledger-events")).begin()
    events = led.events_from_outcomes(document_outcomes(spark, root), run_time(run_ts))
    events = batch.write("ledger_events", events.withColumn("seq", F.lit(batch.id << 40) + F.monotonically_increasing_id()))
    batch.commit("events")
    return events.drop("seq")


def ledger_round_trip(
    spark: SparkSession, root: str, times: tuple[str, ...], out_root: str | None = None, limit_bytes: int = pk.DEFAULT_LIMIT
) -> DataFrame:
    """Ingest the work messages once for each time, folding the ledger after each round.

    A later round meets the ledger that the earlier ones wrote, so it takes up
    only documents that are not done. Returns the last ledger.
    """
    out = out_root or run_folder(spark, "round-trip")
    snapshot = sources.read_ledger_snapshot(spark, root)
    for ts in times:
        ingest_batch(spark, root, out, limit_bytes, ts)
        snapshot = Store(spark, out).fold(snapshot)
    return snapshot
