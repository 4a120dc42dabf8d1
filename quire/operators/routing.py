"""Retry and dead-letter routing over per-key worker results.

A delivery is one (message_id, receive_count); a null count is read as 1
(the first delivery). A key result fails when ``ok`` is false or null. A
delivery is acknowledged only when none of its keys failed; otherwise it is
retried after a fixed backoff, or dead-lettered once its count reaches the
retry limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import broadcastable
from quire.operators.messages import message_bodies

MAX_RETRIES = 3
BACKOFF_SECONDS = 30
DEAD_REASON = "worker_processing_failed"


def delivery_count() -> Column:
    return F.coalesce(F.col("receive_count"), F.lit(1)).cast("int")


def _failed() -> Column:
    return ~F.coalesce(F.col("ok"), F.lit(False))


def key_results(reports: DataFrame) -> DataFrame:
    """Reports with the delivery count filled in; repeated rows stay, since no aggregate below counts rows."""
    return reports.withColumn("receive_count", delivery_count())


def route_failures(reports: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Each failed key of a delivery routed to 'retry' or 'dead'."""
    f = key_results(reports).where(_failed())
    g = f.groupBy("message_id", "receive_count", "pos").agg(F.min("s3_key").alias("s3_key"))
    route = F.when(F.col("receive_count") >= max_retries, F.lit("dead")).otherwise(F.lit("retry"))
    return g.select("message_id", "receive_count", "pos", "s3_key", route.alias("route"))


def deliveries(reports: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """One row per delivery: verdict, key counts, last report time, failed keys by pos."""
    r = key_results(reports)
    failed_entry = F.when(_failed(), F.struct("pos", "s3_key"))
    g = r.groupBy("message_id", "receive_count").agg(
        F.count_distinct("pos").alias("keys"),
        F.count_distinct(F.when(_failed(), F.col("pos"))).alias("failed"),
        F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set(failed_entry)).alias("_failed_entries"),
    )
    verdict = (
        F.when(F.col("failed") == 0, F.lit("ack"))
        .when(F.col("receive_count") >= max_retries, F.lit("dead"))
        .otherwise(F.lit("retry"))
    )
    return g.select(
        "message_id",
        "receive_count",
        verdict.alias("verdict"),
        "keys",
        "failed",
        "last_ts",
        F.transform("_failed_entries", lambda e: e.getField("s3_key")).alias("failed_keys"),
    )


def settle_messages(reports: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """One verdict per delivery: ack, retry or dead."""
    return deliveries(reports, max_retries).select("message_id", "receive_count", "verdict", "keys", "failed")


def _retry_at(last_ts: Column, seconds: int) -> Column:
    return last_ts + F.make_interval(secs=F.lit(seconds))


def retry_candidates(
    reports: DataFrame, as_of: Column, max_retries: int = MAX_RETRIES, backoff_seconds: int = BACKOFF_SECONDS
) -> DataFrame:
    """Deliveries to retry that are eligible again by ``as_of``."""
    d = deliveries(reports, max_retries).where(F.col("verdict") == "retry")
    eligible = _retry_at(F.col("last_ts"), backoff_seconds)
    return d.select(
        "message_id",
        (F.col("receive_count") + 1).cast("int").alias("next_receive_count"),
        eligible.alias("eligible_at"),
    ).where(F.col("eligible_at") <= as_of)


def due_retries(settled: DataFrame, as_of: Column, backoff_seconds: int = BACKOFF_SECONDS) -> DataFrame:
    """(message_id, receive_count) of the next delivery of each message whose last one is due for a retry by ``as_of``.

    ``settled`` has message_id, receive_count, verdict and last_ts for every delivery so far.
    """
    last = settled.groupBy("message_id").agg(
        F.max(F.struct("receive_count", "last_ts", "verdict")).alias("d")
    ).select("message_id", "d.*")
    due = (F.col("verdict") == "retry") & (_retry_at(F.col("last_ts"), backoff_seconds) <= as_of)
    return last.where(due).select("message_id", (F.col("receive_count") + 1).cast("int").alias("receive_count"))


def dead_letters(reports: DataFrame, messages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Per exhausted delivery, its failed keys in list order and the message body."""
    d = deliveries(reports, max_retries).where((F.col("verdict") == "dead") & (F.size("failed_keys") > 0))
    bodies = message_bodies(messages).select("message_id", "body")
    return d.join(bodies, "message_id", "left").select(
        "message_id", "receive_count", "failed_keys", F.lit(DEAD_REASON).alias("reason"), "body"
    )


def settle_deliveries(
    reports: DataFrame, max_retries: int = MAX_RETRIES, backoff_seconds: int = BACKOFF_SECONDS
) -> DataFrame:
    """Every delivery with its verdict, retry time and dead-lettered keys."""
    d = deliveries(reports, max_retries)
    return d.select(
        "message_id",
        "receive_count",
        "verdict",
        F.when(F.col("verdict") == "retry", _retry_at(F.col("last_ts"), backoff_seconds)).alias("retry_at"),
        F.when(F.col("verdict") == "dead", F.col("failed_keys"))
        .otherwise(F.array().cast("array<string>"))
        .alias("failed_keys"),
    )


def _acked_deliveries(reports: DataFrame) -> DataFrame:
    r = key_results(reports)
    return (
        r.groupBy("message_id", "receive_count")
        .agg(F.bool_and(F.coalesce(F.col("ok"), F.lit(False))).alias("acked"))
    )


def redrive_messages(messages: DataFrame, reports: DataFrame, policies: DataFrame) -> DataFrame:
    """Whole messages still unacknowledged after their queue's maximum deliveries, as last delivered.

    ``policies`` (queue, dead_letter_queue, max_receive_count) has one row per
    queue and is broadcast after a size check; queues without a policy never
    redrive.
    """
    # The last delivery: the highest count, then the latest receipt, then the least queue and body.
    last = F.min(F.struct((-F.col("receive_count")).alias("count"), (-F.unix_micros("received_at")).alias("received"), "queue", "body"))
    per_msg = messages.where(F.col("receive_count").isNotNull()).groupBy("message_id").agg(last.alias("last"))
    per_msg = per_msg.select("message_id", (-F.col("last.count")).cast("int").alias("receive_count"), "last.queue", "last.body")
    acked = _acked_deliveries(reports)
    pol = policies.select("queue", "dead_letter_queue", "max_receive_count")
    if broadcastable(pol):
        pol = F.broadcast(pol)
    j = per_msg.join(acked, ["message_id", "receive_count"], "left").join(pol, "queue")
    keep = ~F.coalesce(F.col("acked"), F.lit(False)) & (F.col("receive_count") >= F.col("max_receive_count"))
    return j.where(keep).select("message_id", "queue", "dead_letter_queue", "receive_count", "body")


def delivery_history(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Per message: deliveries seen, highest count, first and last delivery, acknowledged."""
    per_msg = messages.groupBy("message_id").agg(
        (
            F.count_distinct("receive_count")
            + F.max(F.col("receive_count").isNull().cast("int"))
        ).cast("bigint").alias("deliveries"),
        F.max("receive_count").alias("max_receive_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    acked = _acked_deliveries(reports).groupBy("message_id").agg(F.bool_or("acked").alias("_acked"))
    return per_msg.join(acked, "message_id", "left").select(
        "message_id",
        "deliveries",
        "max_receive_count",
        "first_received",
        "last_received",
        F.coalesce(F.col("_acked"), F.lit(False)).alias("acked"),
    )


# An hour after all others, for messages that are still waiting.
NEVER = 1 << 40


def queue_backlog(messages: DataFrame, reports: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Per queue and UTC hour in which a message was sent or settled: both counts, those waiting at its end and the oldest of these.

    A message waits from its sending to the first delivery that was acknowledged
    or dead-lettered. Messages are reduced to hours before anything is put in
    order, so the windows below see one row for each queue and hour.
    """
    settled = deliveries(reports, max_retries).where("verdict <> 'retry'").groupBy("message_id").agg(F.min("last_ts").alias("settled"))
    first = messages.groupBy("message_id").agg(F.min(F.struct("received_at", "queue")).alias("first"), F.min("sent_at").alias("sent"))
    each = first.select("message_id", "first.queue", "sent").join(settled, "message_id", "left")

    def hour(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / 3600)

    left = F.when(F.col("settled").isNull(), F.lit(NEVER)).otherwise(hour(F.greatest("sent", "settled")))
    none, one = F.lit(0), F.lit(1)

    def event(at: Column, sent: Column, settled: Column, leaves: Column) -> Column:
        oldest = F.when(leaves == 1, F.col("sent"))
        return F.struct(at.alias("hour"), sent.alias("n_sent"), settled.alias("n_settled"), leaves.alias("n_left"), oldest.alias("oldest"))

    events = F.array(
        event(hour(F.col("sent")), one, none, none),
        event(F.coalesce(hour(F.col("settled")), F.lit(NEVER)), none, F.col("settled").isNotNull().cast("int"), none),
        event(left, none, none, one),
    )
    hours = each.select("queue", F.inline(events)).groupBy("queue", "hour").agg(
        F.sum("n_sent").alias("sent"), F.sum("n_settled").alias("settled"), F.sum("n_left").alias("left"), F.min("oldest").alias("oldest")
    )
    ordered = Window.partitionBy("queue").orderBy("hour")
    waiting = F.sum(F.col("sent") - F.col("left")).over(ordered)
    # Of the messages that leave later, the first one sent has waited longest; if it was not sent yet, none waits.
    oldest = F.min("oldest").over(ordered.rowsBetween(1, Window.unboundedFollowing))
    rows = hours.select("*", waiting.alias("waiting"), oldest.alias("oldest_sent")).where("sent + settled > 0 and hour < " + str(NEVER))
    return rows.select(
        "queue", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "sent", "settled", "waiting",
        F.when(F.col("waiting") > 0, F.col("oldest_sent")).alias("oldest_sent"),
    )
