"""Streaming jobs. Each starts a query and returns it; ``*_view`` reads its result table.

All queries take a checkpoint folder and a trigger. The default trigger
processes everything available in bounded micro-batches and stops
(``availableNow``); pass ``{"processingTime": "10 seconds"}`` to run
continuously. Restarting with the same checkpoint resumes without lost or
doubled output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions import messages as mf
from quire.operators import ledger as led
from quire.operators import messages as msg
from quire.operators import registry as reg
from quire.operators import routing as rt
from quire.operators.joins import broadcastable, materialize, restrict
from quire.plans import ingest
from quire.sources.objects import ObjectStore
from quire.session import join_path, temporary_tables
from quire.store import Store
from quire.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, handler, trigger: dict | None, mode: str = "append"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .foreachBatch(handler)
        .start()
    )


# -- ingestion -------------------------------------------------------------
# Micro-batches after which the store's ledger is folded, so that a stream reads as much in a year as on its first day.
FOLD_EVERY = 50


def ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    objects: DataFrame | ObjectStore,
    snapshot: DataFrame,
    registry: DataFrame,
    out_root: str,
    checkpoint: str,
    limit_bytes: int = 128 << 20,
    trigger: dict | None = None,
    retry: bool = False,
    wait_seconds: float = rt.BACKOFF_SECONDS,
    unreachable: Column | None = None,
):
    """Run batch ingestion on every micro-batch of a message stream, into a page store.

    A micro-batch is one batch of the store. One that stopped half-way runs again
    as a new batch, and one that was committed is not run twice. With ``retry``
    the stream also takes up its failed messages again once they are due, at most
    three deliveries in all; it needs a processing-time trigger, and runs without
    new input too. ``objects`` is a table of stored objects or an ``ObjectStore``.
    """
    store = Store(spark, out_root)
    if retry:
        messages = messages.unionByName(_clock(messages))

    def handle(df: DataFrame, epoch: int) -> None:
        if store.epochs().get(checkpoint, -1) >= epoch:
            return
        with temporary_tables(spark):
            due, taken_up = _due_messages(store) if retry else (None, [])
            if not taken_up and df.isEmpty():
                return
            delivered = materialize(df.unionByName(due) if taken_up else df, "delivered")
            batch = store.begin()
            ingest.ingest_messages(
                batch, delivered, objects, snapshot, registry, None, limit_bytes,
                wait_seconds=wait_seconds, unreachable=unreachable,
            )
            batch.commit("messages", epochs={checkpoint: epoch}, taken_up=taken_up)
            if len(store.since_fold()) > FOLD_EVERY:
                store.fold(snapshot)

    return _start(messages, checkpoint, handle, trigger)


def _clock(messages: DataFrame) -> DataFrame:
    """A stream without rows that still has something new every second, so that micro-batches run without new messages."""
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema))


def _due_messages(store: Store) -> tuple[DataFrame | None, list[int]]:
    """Messages that the store's batches gave back and that are due by now, and the numbers of these batches.

    All messages of a batch are due at the same time. One that a later batch gave
    back again waits for that batch.
    """
    waiting = store.returned()
    if not waiting:
        return None, []
    held = store.rows_of("retries", waiting)
    due = [r[0] for r in held.where(F.col("eligible_at") <= ingest.run_time()).select("batch_id").distinct().collect()]
    names = schemas.WORK_MESSAGES.names
    latest = held.groupBy("message_id").agg(F.max_by(F.struct(*names, "batch_id"), F.struct("receive_count", "batch_id")).alias("m"))
    return latest.where(F.col("m.batch_id").isin(due)).select(*(f"m.{n}" for n in names)), sorted(due)


def ingest_stream_view(spark: SparkSession, out_root: str) -> DataFrame:
    """Page rows written over the whole stream."""
    return Store(spark, out_root).pages().drop("part_key")


def settled_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """The last delivery of every message that a store ingested, with its verdict and the keys that failed."""
    deliveries = Store(spark, out_root).read("deliveries")
    last = deliveries.groupBy("message_id").agg(
        F.max_by(F.struct("receive_count", "verdict", "failed_keys"), F.struct("receive_count", "batch_id")).alias("last")
    )
    return last.select("message_id", "last.*")


# -- ledger state ----------------------------------------------------------
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keep_state_on_disk(spark: SparkSession) -> None:
    """State of every document outgrows memory; a provider that the session names itself is left alone."""
    name = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBacked" in spark.conf.get(name, "HDFSBacked"):
        spark.conf.set(name, _DISK_STATE)


def _fold_stream(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None):
    """Start the fold of an event stream; each micro-batch writes the stretches of time that it changed."""
    _keep_state_on_disk(events.sparkSession)
    return _start(led.fold_stretches(events), checkpoint, lambda df, epoch: sinks.write_epoch(df, out_dir, epoch), trigger, "update")


def _folded(spark: SparkSession, out_dir: str) -> DataFrame:
    return led.join_stretches(sinks.latest(sinks.read_log(spark, out_dir, led.STRETCHES), ["s3_key", "stretch"]))


def stream_ledger(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live ledger from the event stream, in keyed state that never expires.

    A late event lands in its (ts, seq) place, however late it is, and a late
    done cuts what follows it. State is kept per key and minute, so an update
    costs the same however long a key's history is.
    """
    return _fold_stream(events, out_dir, checkpoint, trigger)


def stream_ledger_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return _folded(spark, out_dir).drop("page_events")


def stream_page_progress(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live pages processed per document, counting up to the first done in (ts, seq) order; 0 before the first page."""
    # Errors would only fill the state.
    return _fold_stream(events.withColumn("error", F.lit(None).cast("string")), out_dir, checkpoint, trigger)


def stream_page_progress_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return _folded(spark, out_dir).select("s3_key", "pages_processed", "page_events")


# -- messages --------------------------------------------------------------
def stream_quarantine_messages(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Dead-letter undecodable messages as they arrive, judged by their earliest delivery's body."""

    def handle(df: DataFrame, epoch: int) -> None:
        rows = mf.with_resolved(df).select("message_id", F.array().cast("array<string>").alias("failed_keys"),
                                           F.lit(msg.INVALID_REASON).alias("reason"), "body", "valid")
        sinks.write_epoch(rows, out_dir, epoch)

    return _start(msg.message_bodies(messages), checkpoint, handle, trigger, "update")


def stream_quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    log = sinks.read_log(spark, out_dir, schemas.ddl(schemas.DEAD_LETTERS) + ", valid boolean")
    return sinks.latest(log, ["message_id"]).where(~F.col("valid")).drop("valid")


def stream_skip_redelivered(
    messages: DataFrame, snapshot: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
):
    """Per key already done, how many deliveries named it again (and were skipped).

    Counts are additive, so each micro-batch appends its own per-key counts
    (overwritten if the batch is replayed) and the view sums them; no keyed
    state is needed. The done keys are materialised once, before the stream
    starts, and broadcast when their size is proven small.
    """
    done = materialize(led.done_keys(snapshot).distinct())
    small = broadcastable(done)

    def handle(batch: DataFrame, epoch: int) -> None:
        resolved = mf.with_resolved(batch.select("body"))
        work = resolved.select(F.explode_outer("keys").alias("s3_key")).where(F.col("s3_key").isNotNull())
        hits = work.join(F.broadcast(done) if small else done, "s3_key")
        sinks.write_epoch(hits.groupBy("s3_key").agg(F.count("*").alias("deliveries")), out_dir, epoch)

    return _start(messages, checkpoint, handle, trigger)


def stream_skip_redelivered_view(spark: SparkSession, out_dir: str) -> DataFrame:
    log = sinks.read_log(spark, out_dir, "s3_key string, deliveries bigint")
    return log.groupBy("s3_key").agg(F.sum("deliveries").alias("deliveries"))


# -- routing ---------------------------------------------------------------
def _delivery_state(reports: DataFrame) -> DataFrame:
    failed = ~F.coalesce(F.col("ok"), F.lit(False))
    return reports.withColumn("receive_count", rt.delivery_count()).groupBy("message_id", "receive_count").agg(
        F.collect_set(F.when(failed, F.struct("pos", "s3_key"))).alias("failed_entries"),
        F.max("ts").alias("last_ts"),
    )


def stream_dead_letters(
    reports: DataFrame, messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_retries: int = rt.MAX_RETRIES,
):
    """Dead letters as key results arrive; a delivery's row always holds all its failed keys."""

    def handle(df: DataFrame, epoch: int) -> None:
        dead = materialize(df.where((F.col("receive_count") >= max_retries) & (F.size("failed_entries") > 0)), "dead")
        bodies = msg.message_bodies(restrict(messages, dead, "message_id")).select("message_id", "body")
        rows = dead.join(bodies, "message_id", "left").select(
            "message_id",
            "receive_count",
            F.transform(F.array_sort("failed_entries"), lambda e: e.getField("s3_key")).alias("failed_keys"),
            F.lit(rt.DEAD_REASON).alias("reason"),
            "body",
        )
        sinks.write_epoch(rows, out_dir, epoch)

    return _start(_delivery_state(reports), checkpoint, handle, trigger, "update")


def stream_dead_letters_view(spark: SparkSession, out_dir: str) -> DataFrame:
    log = sinks.read_log(
        spark, out_dir, "message_id string, receive_count int, failed_keys array<string>, reason string, body string"
    )
    return sinks.latest(log, ["message_id", "receive_count"])


def stream_retry_schedule(
    reports: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, max_retries: int = rt.MAX_RETRIES
):
    """Deliveries with a failed key below the retry limit and when they become due."""

    def handle(df: DataFrame, epoch: int) -> None:
        rows = df.select(
            "message_id",
            (F.col("receive_count") + 1).cast("int").alias("next_receive_count"),
            (F.col("last_ts") + F.make_interval(secs=F.lit(rt.BACKOFF_SECONDS))).alias("eligible_at"),
            ((F.size("failed_entries") > 0) & (F.col("receive_count") < max_retries)).alias("due"),
        )
        sinks.write_epoch(rows, out_dir, epoch)

    return _start(_delivery_state(reports), checkpoint, handle, trigger, "update")


def stream_retry_schedule_view(spark: SparkSession, out_dir: str, as_of) -> DataFrame:
    log = sinks.read_log(
        spark, out_dir, "message_id string, next_receive_count int, eligible_at timestamp, due boolean"
    )
    cur = sinks.latest(log, ["message_id", "next_receive_count"])
    return cur.where(F.col("due") & (F.col("eligible_at") <= as_of)).drop("due")


# -- registry --------------------------------------------------------------
def stream_register_parts(
    part_keys: DataFrame, registry: DataFrame, out_root: str, checkpoint: str, run_ts, trigger: dict | None = None
):
    """Register new parts (insert-only) and announce every arrival, per micro-batch."""
    reg_dir = join_path(out_root, "registry")
    outbox_dir = join_path(out_root, "outbox")

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        earlier = sinks.read_log(spark, reg_dir, "s3_key string, status string, timestamp bigint")
        existing = registry.select("s3_key", "status", "timestamp").unionByName(
            earlier.where(F.col("batch_id") < epoch).drop("batch_id")
        )
        sinks.write_epoch(reg.register_parts(df, existing, run_ts), reg_dir, epoch)
        sinks.write_epoch(df.select(F.to_json(F.struct("s3_key")).alias("body")), outbox_dir, epoch)

    return _start(part_keys, checkpoint, handle, trigger)


def stream_register_parts_view(spark: SparkSession, out_root: str) -> DataFrame:
    log = sinks.read_log(spark, join_path(out_root, "registry"), "s3_key string, status string, timestamp bigint")
    return log.drop("batch_id")
