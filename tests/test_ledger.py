import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quire.operators import ledger as led
from tests.conftest import sf

EVENTS = "s3_key string, kind string, n bigint, error string, ts timestamp, seq bigint"


def history(spark, kinds):
    rows = []
    for i, (kind, n, err) in enumerate(kinds):
        rows.append(("k", kind, n, err, f"2026-10-01 00:00:{i:02d}", i))
    return spark.createDataFrame(rows, "s3_key string, kind string, n bigint, error string, ts string, seq bigint").withColumn(
        "ts", F.to_timestamp("ts")
    )


@pytest.mark.parametrize(
    "events,expected",
    [
        ([("start", None, None), ("page", 2, None), ("done", 2, None)], ("done", 0, 2, 2, None)),
        (
            [("start", None, None), ("page", 1, None), ("fail", None, "x"), ("start", None, None), ("page", 3, None), ("done", 3, None)],
            ("done", 1, 4, 3, "x"),
        ),
        ([("start", None, None), ("fail", None, "x"), ("start", None, None)], ("processing", 1, 0, None, "x")),
        ([("start", None, None), ("done", 0, None), ("start", None, None), ("fail", None, "x")], ("done", 0, 0, 0, None)),
        ([("start", None, None), ("fail", None, "e" * 2000)], ("failed", 1, 0, None, "e" * 1024)),
        ([("page", 1, None), ("page", 2, None)], (None, 0, 3, None, None)),
    ],
)
def test_fold_histories(spark, events, expected):
    r = led.fold_ledger(history(spark, events)).collect()[0]
    assert (r["status"], r["attempts"], r["pages_processed"], r["total_pages"], r["last_error"]) == expected


def test_late_event_lands_in_place_and_repeats_count_once(spark):
    df = spark.createDataFrame(
        [
            ("k", "page", 5, None, "2026-10-01 00:00:05", 9),
            ("k", "done", 1, None, "2026-10-01 00:00:03", 3),
            ("k", "page", 1, None, "2026-10-01 00:00:01", 1),
            ("k", "page", 1, None, "2026-10-01 00:00:01", 1),
            ("k", "oops", None, None, "2026-10-01 00:00:02", 2),
        ],
        "s3_key string, kind string, n bigint, error string, ts string, seq bigint",
    ).withColumn("ts", F.to_timestamp("ts"))
    r = led.fold_ledger(df).collect()[0]
    assert (r["status"], r["pages_processed"], r["total_pages"]) == ("done", 1, 1)


def test_compact_equals_fold_for_empty_snapshot(spark):
    events = spark.read.parquet(f"{sf('sf0.01')}/ledger_events.parquet")
    empty = spark.createDataFrame([], "s3_key string, status string, attempts bigint, "
                                  "pages_processed bigint, total_pages bigint, last_error string, last_updated timestamp")
    a = sorted(map(tuple, led.compact_ledger(empty, events).collect()))
    b = sorted(map(tuple, led.fold_ledger(events).collect()))
    assert a == b


def test_done_snapshot_is_terminal(spark):
    snap = spark.createDataFrame(
        [("k", "done", 0, 3, 3, None)], "s3_key string, status string, attempts bigint, pages_processed bigint, total_pages bigint, last_error string"
    ).withColumn("last_updated", F.to_timestamp(F.lit("2026-10-01 00:00:00")))
    ev = history(spark, [("start", None, None), ("fail", None, "boom")])
    r = led.compact_ledger(snap, ev).collect()[0]
    assert (r["status"], r["attempts"], r["last_error"]) == ("done", 0, None)


def test_events_from_outcomes(spark):
    out = spark.createDataFrame(
        [("a", "success", 2, None, None), ("b", "failed", None, None, "bad"), ("c", "skipped", None, "already_done", None), ("z", "success", 0, None, None)],
        "s3_key string, status string, pages bigint, reason string, error string",
    )
    ev = led.events_from_outcomes(out, F.lit("2026-12-01 00:00:00").cast("timestamp"))
    rows = sorted((r["s3_key"], r["ord"], r["kind"], r["n"], r["error"]) for r in ev.collect())
    assert rows == [
        ("a", 0, "start", None, None), ("a", 1, "page", 1, None), ("a", 2, "page", 1, None), ("a", 3, "done", 2, None),
        ("b", 0, "start", None, None), ("b", 1, "fail", None, "bad"),
        ("z", 0, "start", None, None), ("z", 1, "done", 0, None),
    ]


def test_error_classes_mask_numbers(spark):
    ledger_df = spark.createDataFrame(
        [
            ("a", "failed", 2, "Timeout after 30s at 0x7f3a\nTraceback ...", None),
            ("b", "failed", 1, "  Timeout after 45s at 0x11 ", None),
            ("c", "failed", 1, None, None),
            ("d", "done", 1, "Timeout after 1s", None),
        ],
        "s3_key string, status string, attempts bigint, last_error string, total_pages bigint",
    )
    got = sorted(map(tuple, led.error_classes(ledger_df).collect()))
    assert got == [("", 1, 1, "c"), ("Timeout after #s at 0x#", 2, 3, "a")]


def test_no_task_gets_all_events_of_a_key(spark):
    kinds = [("start", None, None), *[("page", 1, None)] * 300, ("done", 300, None), ("page", 5, None)]
    rows = [("hot", kind, n, err, i) for i, (kind, n, err) in enumerate(kinds)]
    events = spark.createDataFrame(rows, "s3_key string, kind string, n bigint, error string, seq bigint")
    events = events.withColumn("ts", F.timestamp_seconds("seq")).select("s3_key", "kind", "n", "error", "ts", "seq")
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        tasks = led.applied_events(events).groupBy(F.spark_partition_id()).count().collect()
        row = led.fold_ledger(events).collect()[0]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 302
    assert (row["status"], row["pages_processed"], row["total_pages"]) == ("done", 300, 300)


def test_stretches_join_to_the_folded_ledger(spark):
    # Random events, some within one minute, with repeated rows, null counts and errors, unknown kinds and early dones.
    rng = random.Random(5)
    rows = []
    for seq in range(3000):
        kind = rng.choices(["start", "page", "fail", "done", "other"], [3, 9, 3, 0.4, 1])[0]
        key = "hot" if seq % 3 == 0 else f"k{rng.randrange(150)}"
        if key == "hot" and kind == "done" and seq < 2500:
            kind = "page"
        ts = datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(seconds=rng.randrange(40 * 60) // 7 * 7)
        rows.append((key, kind, rng.choice([None, 1, 2, 7]), rng.choice([None, "e" * 1500, f"boom {seq}"]), ts, seq))
    rows += rng.sample(rows, 300)
    events = spark.createDataFrame(rows, EVENTS)
    joined = led.join_stretches(led.fold_stretches(events))
    assert {r.s3_key: tuple(r)[:-1] for r in joined.collect()} == {r.s3_key: tuple(r) for r in led.fold_ledger(events).collect()}
