"""The per-document status ledger as tables.

A ledger row is ``s3_key, status, attempts, pages_processed, total_pages,
last_error, last_updated``. It changes through four kinds of event:

    start    status becomes processing (unless done); counters appear as 0
    page(n)  pages_processed += n
    done(n)  status done, total_pages = n
    fail(e)  attempts += 1, status failed, last_error = first 1024 chars of e

Events are ordered by (ts, seq); rows repeating a seq are copies and count
once. Every operator aggregates updates to one row per key first (partial
aggregation before the shuffle, so a hot key is split across tasks) and then
joins that to the snapshot, which holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.operators.joins import restrict

KINDS = ("start", "page", "done", "fail")
ERROR_CHARS = 1024
LEDGER_COLUMNS = [f.name for f in schemas.LEDGER]


def _order() -> Column:
    return F.struct("ts", "seq")


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each event once: rows repeating a seq are exact copies, so a plain distinct
    (a hash aggregate keyed on all columns, which spreads a hot key) removes them."""
    return events.select(*[f.name for f in schemas.LEDGER_EVENTS]).distinct()


def _truncate(err: Column) -> Column:
    return F.substring(err, 1, ERROR_CHARS)


def _updates(events: DataFrame, kind: str) -> DataFrame:
    return dedupe_events(events.where(F.col("kind") == kind))


def _merge(snapshot: DataFrame, agg: DataFrame, cols: dict) -> DataFrame:
    """Full outer join snapshot with per-key updates and compute the next row."""
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in LEDGER_COLUMNS])
    j = s.join(agg, s["s_s3_key"] == agg["u_key"], "full")
    has = F.col("u_key").isNotNull()
    out = []
    for c in LEDGER_COLUMNS:
        if c == "s3_key":
            out.append(F.coalesce(F.col("s_s3_key"), F.col("u_key")).alias("s3_key"))
        elif c in cols:
            out.append(F.when(has, cols[c]).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            out.append(F.col(f"s_{c}").alias(c))
    return j.select(*out)


def mark_processing(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Next ledger after start events: processing unless done, counters kept or 0."""
    agg = _updates(events, "start").groupBy(F.col("s3_key").alias("u_key")).agg(F.max("ts").alias("u_ts"))
    not_done = F.coalesce(F.col("s_status") != "done", F.lit(True))
    cols = {
        "status": F.when(not_done, F.lit("processing")).otherwise(F.col("s_status")),
        "attempts": F.when(not_done, F.coalesce(F.col("s_attempts"), F.lit(0).cast("bigint"))).otherwise(
            F.col("s_attempts")
        ),
        "pages_processed": F.when(
            not_done, F.coalesce(F.col("s_pages_processed"), F.lit(0).cast("bigint"))
        ).otherwise(F.col("s_pages_processed")),
        "last_updated": F.when(not_done, F.greatest(F.col("s_last_updated"), F.col("u_ts"))).otherwise(
            F.col("s_last_updated")
        ),
    }
    return _merge(snapshot, agg, cols)


def add_page_progress(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Next ledger after page events: the counter grows whatever the status."""
    agg = _updates(events, "page").groupBy(F.col("s3_key").alias("u_key")).agg(
        F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("u_n"), F.max("ts").alias("u_ts")
    )
    cols = {
        "pages_processed": F.coalesce(F.col("s_pages_processed"), F.lit(0).cast("bigint")) + F.col("u_n"),
        "last_updated": F.greatest(F.col("s_last_updated"), F.col("u_ts")),
    }
    return _merge(snapshot, agg, cols)


def mark_done(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Next ledger after done events: status done, total from the latest event."""
    latest = F.max_by(F.struct("n", "ts"), _order())
    agg = _updates(events, "done").groupBy(F.col("s3_key").alias("u_key")).agg(latest.alias("u"))
    cols = {
        "status": F.lit("done"),
        "total_pages": F.col("u.n"),
        "last_updated": F.greatest(F.col("s_last_updated"), F.col("u.ts")),
    }
    return _merge(snapshot, agg, cols)


def mark_failed(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Next ledger after fail events: count them, keep the latest error, truncated."""
    latest = F.max_by(F.struct("error", "ts"), _order())
    agg = _updates(events, "fail").groupBy(F.col("s3_key").alias("u_key")).agg(
        F.count("*").alias("u_count"), latest.alias("u")
    )
    cols = {
        "status": F.lit("failed"),
        "attempts": F.coalesce(F.col("s_attempts"), F.lit(0).cast("bigint")) + F.col("u_count"),
        "last_error": _truncate(F.col("u.error")),
        "last_updated": F.greatest(F.col("s_last_updated"), F.col("u.ts")),
    }
    return _merge(snapshot, agg, cols)


# Slices of a key's events; a key that holds a large share of the log is spread over as many tasks.
SLICES = 32


def applied_events(events: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """Events that apply, each once: none after the first done; ``known`` marks those of known kinds.

    ``blocked`` lists keys whose snapshot is already done; none of their events
    apply. Only keys with events to leave out are joined, by key and slice, so
    that no task gets all events of a key.
    """
    columns = [f.name for f in schemas.LEDGER_EVENTS]
    e = events.select(*columns, F.pmod(F.xxhash64("seq"), F.lit(SLICES)).cast("int").alias("slice"))
    e = e.repartition("s3_key", "slice").distinct()
    # The cut is a minimum, so repeated rows need no deduplication here.
    cuts = events.groupBy("s3_key").agg(
        F.min(F.when(F.col("kind") == "done", _order())).alias("cut"), F.max(_order()).alias("last")
    )
    if blocked is None:
        cuts = cuts.where("last > cut").select("s3_key", "cut")
    else:
        cuts = cuts.join(blocked.distinct().withColumn("blocked", F.lit(True)), "s3_key", "left")
        cuts = cuts.where("blocked or last > cut").select("s3_key", F.when(F.col("blocked").isNull(), F.col("cut")).alias("cut"))
    cuts = cuts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    j = e.join(cuts.withColumn("cuts", F.lit(True)), ["s3_key", "slice"], "left")
    return j.where(F.col("cuts").isNull() | (_order() <= F.col("cut"))).select(*columns, F.col("kind").isin(*KINDS).alias("known"))


def _fold_aggregates(applied: DataFrame) -> DataFrame:
    """Per key: the effect of its applied events, computed with partial aggregates."""
    def is_(k: str) -> Column:
        return F.col("kind") == k

    status_event = F.when(is_("start") | is_("fail") | is_("done"), _order())
    return applied.groupBy("s3_key").agg(
        F.max_by(F.col("kind"), status_event).alias("e_status_kind"),
        F.count_if(is_("fail")).alias("e_fails"),
        F.sum(F.when(is_("page"), F.coalesce(F.col("n"), F.lit(0)))).alias("e_pages"),
        F.max(F.when(is_("done"), F.lit(True))).alias("e_done"),
        F.max_by(F.col("n"), F.when(is_("done"), _order())).alias("e_total"),
        F.max(is_("fail")).alias("e_has_fail"),
        F.max_by(F.col("error"), F.when(is_("fail"), _order())).alias("e_error"),
        F.max(F.when(F.col("known"), F.col("ts"))).alias("e_ts"),
    )


def _status_of_kind() -> Column:
    k = F.col("e_status_kind")
    return (
        F.when(k == "start", F.lit("processing"))
        .when(k == "fail", F.lit("failed"))
        .when(k == "done", F.lit("done"))
    )


def fold_ledger(events: DataFrame) -> DataFrame:
    """Current state of every document from its whole event history; done is terminal."""
    agg = _fold_aggregates(applied_events(events))
    return agg.select(
        "s3_key",
        _status_of_kind().alias("status"),
        F.coalesce(F.col("e_fails"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("e_pages"), F.lit(0)).cast("bigint").alias("pages_processed"),
        F.when(F.col("e_done"), F.col("e_total")).cast("bigint").alias("total_pages"),
        F.when(F.col("e_has_fail"), _truncate(F.col("e_error"))).alias("last_error"),
        F.col("e_ts").alias("last_updated"),
    )


# Length of a stretch of a key's time, of which a stream keeps the events together.
STRETCH_SECONDS = 60


def fold_stretches(events: DataFrame) -> DataFrame:
    """One row per key and stretch of time in which it has events: what these did, up to their first done.

    Made for streams: the state of a stretch is its set of events, so a late
    event touches one stretch only, and a key with many events is spread over
    as many tasks as it has stretches.
    """
    event = F.struct(F.unix_micros("ts").alias("ts"), "seq", "kind", "n", _truncate(F.col("error")).alias("error"))
    stretch = F.floor(F.unix_seconds("ts") / STRETCH_SECONDS).alias("stretch")
    kept = events.groupBy("s3_key", stretch).agg(F.collect_set(event).alias("events"))
    ordered = kept.select("s3_key", "stretch", F.array_sort("events").alias("events"))
    done_at = F.array_position(F.transform("events", lambda e: e["kind"]), "done")
    cut = ordered.withColumn("done_at", F.coalesce(done_at, F.lit(0)).cast("int"))
    applied = F.when(F.col("done_at") > 0, F.slice("events", 1, F.col("done_at"))).otherwise(F.col("events"))

    def of(*kinds: str) -> Column:
        return F.filter("events", lambda e: e["kind"].isin(*kinds))

    def last(kind_events: str, field: str) -> Column:
        return F.try_element_at(kind_events, F.lit(-1))[field]

    parts = cut.select(
        "s3_key", "stretch", (F.col("done_at") > 0).alias("done"), applied.alias("events")
    ).select(
        "s3_key", "stretch", "done", of("page").alias("pages"), of("fail").alias("fails"),
        of("start", "fail", "done").alias("changes"), of(*KINDS).alias("known"),
    )
    return parts.select(
        "s3_key",
        "stretch",
        "done",
        last("changes", "kind").alias("kind"),
        F.size("fails").cast("bigint").alias("fails"),
        last("fails", "error").alias("error"),
        F.aggregate("pages", F.lit(0).cast("bigint"), lambda total, e: total + F.coalesce(e["n"], F.lit(0))).alias("pages"),
        F.size("pages").cast("bigint").alias("page_events"),
        F.when(F.col("done"), last("changes", "n")).alias("total"),
        F.timestamp_micros(last("known", "ts")).alias("ts"),
    )


STRETCHES = (
    "s3_key string, stretch bigint, done boolean, kind string, fails bigint, error string, pages bigint, "
    "page_events bigint, total bigint, ts timestamp"
)


def join_stretches(stretches: DataFrame) -> DataFrame:
    """The ledger that the stretches of all keys give, equal to ``fold_ledger`` of their events, and each key's page events."""
    cuts = stretches.groupBy("s3_key").agg(F.min(F.when(F.col("done"), F.col("stretch"))).alias("cut"), F.max("stretch").alias("last"))
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    # As in applied_events: only keys with something to leave out, by key and slice.
    cuts = cuts.where("last > cut").select("s3_key", "cut", slices)
    sliced = stretches.withColumn("slice", F.pmod("stretch", F.lit(SLICES)).cast("int"))
    applied = sliced.join(cuts, ["s3_key", "slice"], "left").where("cut is null or stretch <= cut")
    agg = applied.groupBy("s3_key").agg(
        F.max_by("kind", F.when(F.col("kind").isNotNull(), F.col("stretch"))).alias("e_status_kind"),
        F.sum("fails").alias("attempts"),
        F.sum("pages").alias("pages_processed"),
        F.max_by("total", F.when(F.col("done"), F.col("stretch"))).alias("total_pages"),
        F.max_by("error", F.when(F.col("fails") > 0, F.col("stretch"))).alias("last_error"),
        F.max("ts").alias("last_updated"),
        F.sum("page_events").alias("page_events"),
    )
    return agg.withColumn("status", _status_of_kind()).select(*LEDGER_COLUMNS, "page_events")


def compact_ledger(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Fold new events onto the last snapshot: the next snapshot, done terminal."""
    done_keys = snapshot.where(F.col("status") == "done").select("s3_key")
    agg = _fold_aggregates(applied_events(events, done_keys))
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in LEDGER_COLUMNS])
    j = s.join(agg, s["s_s3_key"] == agg["s3_key"], "full")
    has = agg["s3_key"].isNotNull()
    zero = F.lit(0).cast("bigint")
    status = F.when(has & F.col("e_status_kind").isNotNull(), _status_of_kind()).otherwise(F.col("s_status"))
    return j.select(
        F.coalesce(F.col("s_s3_key"), agg["s3_key"]).alias("s3_key"),
        status.alias("status"),
        (F.coalesce(F.col("s_attempts"), zero) + F.coalesce(F.col("e_fails"), zero)).alias("attempts"),
        (F.coalesce(F.col("s_pages_processed"), zero) + F.coalesce(F.col("e_pages"), zero)).alias(
            "pages_processed"
        ),
        F.when(F.col("e_done") & has, F.col("e_total")).otherwise(F.col("s_total_pages")).alias("total_pages"),
        F.when(F.col("e_has_fail") & has, _truncate(F.col("e_error"))).otherwise(F.col("s_last_error")).alias(
            "last_error"
        ),
        F.greatest(F.col("s_last_updated"), F.col("e_ts")).alias("last_updated"),
    )


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Documents per status (null its own group) with attempt and page totals."""
    return ledger.groupBy("status").agg(
        F.count("*").alias("documents"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("pages_processed").cast("bigint").alias("pages_processed"),
        F.sum("total_pages").cast("bigint").alias("total_pages"),
    )


def overcounted_documents(ledger: DataFrame) -> DataFrame:
    """Done documents whose page counter passed their total because of retries."""
    return ledger.where((F.col("status") == "done") & (F.col("pages_processed") > F.col("total_pages"))).select(
        "s3_key",
        "pages_processed",
        "total_pages",
        (F.col("pages_processed") - F.col("total_pages")).alias("excess"),
        "attempts",
    )


def done_keys(ledger: DataFrame) -> DataFrame:
    """Keys whose ledger status is exactly 'done'."""
    return ledger.where(F.col("status") == "done").select("s3_key")


def lookup_state(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger state of each requested key, all null (found false) when absent.

    The requested keys are broadcast into the ledger scan when small, so only
    matching ledger rows reach the join.
    """
    k = keys.select("s3_key").distinct()
    cols = [c for c in LEDGER_COLUMNS if c != "s3_key"]
    lg = restrict(ledger, k, "s3_key").select("s3_key", *cols, F.lit(True).alias("_found"))
    j = k.join(lg, "s3_key", "left")
    return j.select("s3_key", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *cols)


def skip_done(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requested keys flagged skipped (reason already_done) when the ledger says done."""
    k = keys.select("s3_key").distinct()
    d = restrict(done_keys(ledger), k, "s3_key").distinct().withColumn("_done", F.lit(True))
    j = k.join(d, "s3_key", "left")
    skipped = F.coalesce(F.col("_done"), F.lit(False))
    return j.select("s3_key", skipped.alias("skipped"), F.when(skipped, F.lit("already_done")).alias("reason"))


def pending_documents(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored documents not done: state failed/processing/counted/unseen and attempts."""
    o = objects.select("s3_key", "bucket")
    lg = ledger.select("s3_key", F.col("status").alias("_status"), F.col("attempts").alias("_attempts"),
                       F.lit(True).alias("_seen"))
    j = o.join(lg, "s3_key", "left").where(F.coalesce(F.col("_status") != "done", F.lit(True)))
    state = F.when(F.col("_seen").isNull(), F.lit("unseen")).when(
        F.col("_status").isNull(), F.lit("counted")
    ).otherwise(F.col("_status"))
    return j.select(
        "s3_key", "bucket", state.alias("state"), F.coalesce(F.col("_attempts"), F.lit(0).cast("bigint")).alias("attempts")
    )


def _event(kind: str, n: Column, error: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), n.cast("bigint").alias("n"), error.cast("string").alias("error"))


def events_from_outcomes(outcomes: DataFrame, ts: Column) -> DataFrame:
    """Ledger events a batch appends for its outcomes.

    Skipped keys give none; others give start, then page(1) per page and
    done(pages) on success, or fail(error). ``ord`` numbers a key's events.
    """
    o = outcomes.where(F.col("status") != "skipped")
    none = F.lit(None)
    pages = F.coalesce(F.col("pages"), F.lit(0))
    success = F.concat(
        F.array(_event("start", none, none)),
        F.array_repeat(_event("page", F.lit(1), none), pages.cast("int")),
        F.array(_event("done", pages, none)),
    )
    failure = F.array(_event("start", none, none), _event("fail", none, F.col("error")))
    events = F.when(F.col("status") == "success", success).otherwise(failure)
    x = o.select("s3_key", F.posexplode(events).alias("ord", "e"))
    return x.select(
        "s3_key",
        F.col("ord").cast("bigint").alias("ord"),
        F.col("e.kind").alias("kind"),
        F.col("e.n").alias("n"),
        F.col("e.error").alias("error"),
        ts.alias("ts"),
    )


def error_class(err: Column) -> Column:
    """A failure's class: its first line, trimmed, digits and hex runs masked."""
    first = F.trim(F.substring_index(F.replace(err, F.lit("\r"), F.lit("")), "\n", 1))
    hex_masked = F.regexp_replace(first, r"0x[0-9A-Fa-f]+", "0x@")
    return F.replace(F.regexp_replace(hex_masked, r"[0-9]+", "#"), F.lit("#x@"), F.lit("0x#"))


def error_classes(ledger: DataFrame) -> DataFrame:
    """Failed documents grouped by error class, with attempts and one example key."""
    failed = ledger.where(F.col("status") == "failed")
    return failed.groupBy(error_class(F.coalesce(F.col("last_error"), F.lit(""))).alias("error_class")).agg(
        F.count("*").alias("documents"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.min("s3_key").alias("example_key"),
    )


def daily_throughput(events: DataFrame) -> DataFrame:
    """Per UTC day of the event log: starts, pages added, documents finished and failures."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    e = dedupe_events(events).withColumn("day", utc_day)
    return e.groupBy("day").agg(
        F.count_if(F.col("kind") == "start").alias("starts"),
        F.coalesce(F.sum(F.when(F.col("kind") == "page", F.coalesce(F.col("n"), F.lit(0)))), F.lit(0)).cast("bigint").alias("pages"),
        F.count_distinct(F.when(F.col("kind") == "done", F.col("s3_key"))).alias("documents_done"),
        F.count_if(F.col("kind") == "fail").alias("failures"),
    )
