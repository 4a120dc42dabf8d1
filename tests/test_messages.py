import json

import pytest
from pyspark.sql import functions as F

from quire.functions import messages as mf
from quire.functions.uris import uri_bucket_key
from quire.operators import messages as ops
from quire.plans import intake
from tests.conftest import sf

ALIASES = ("s3_keys", "s3_key", "key", "s3Uri", "s3_uri")


def brute_resolve(body):
    """Straightforward Python statement of key resolution, for comparison."""
    if body == "":
        return None, False
    try:
        p = json.loads(body)
    except ValueError:
        return [body], True
    if not isinstance(p, dict):
        return None, False
    for a in ALIASES:
        v = p.get(a)
        if not v:
            continue
        if isinstance(v, str):
            return [v], True
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            return list(v), True
        return None, False
    return [body], True


CASES = [
    ('{"s3_keys": ["a", "b"]}', ["a", "b"], True),
    ('{"s3_keys": ["a", "a"]}', ["a", "a"], True),
    ('{"s3_key": "a.pdf"}', ["a.pdf"], True),
    ('{"s3_key": ["a"]}', ["a"], True),
    ('{"bucket": "x", "key": "k", "job_id": "1"}', ["k"], True),
    ('{"s3Uri": "s3://b/k"}', ["s3://b/k"], True),
    ('{"s3_uri": "s3://b/k"}', ["s3://b/k"], True),
    ('{"s3_keys": [], "s3_key": "", "key": "k"}', ["k"], True),
    ('{"s3_keys": ["a"], "key": "k"}', ["a"], True),
    ("raw/a.pdf", ["raw/a.pdf"], True),
    ('{"other": 1}', ['{"other": 1}'], True),
    ("[1]", None, False),
    ("", None, False),
    ("   ", ["   "], True),
    ("42", None, False),
    ("null", None, False),
    ('"just a string"', None, False),
    ('{"s3_keys": [1, 2]}', None, False),
    ('{"s3_key": 7}', None, False),
    ('{"s3_key": 0, "key": "k"}', ["k"], True),
    ('{"s3_key": false, "key": "k"}', ["k"], True),
    ('{"s3_key": {}, "key": "k"}', ["k"], True),
    ('{"s3_key": {"a": 1}}', None, False),
    ('{"s3_keys": ["a", null]}', None, False),
    ('{"s3_keys": null, "s3_key": "x"}', ["x"], True),
    ('{"s3_key": "a\\u00f1o"}', ["año"], True),
    ('  {"s3_key": "padded"}\n', ["padded"], True),
    ('{"s3_key": "trunc', ['{"s3_key": "trunc'], True),
]


@pytest.mark.parametrize("body,keys,valid", CASES)
def test_resolve_cases(spark, body, keys, valid):
    assert brute_resolve(body) == (keys, valid)
    df = spark.createDataFrame([(body,)], "body string")
    r = mf.with_resolved(df).collect()[0]
    assert (r["keys"], r["valid"]) == (keys, valid)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_resolve_matches_brute_force_on_tables(spark, name):
    root = sf(name)
    msgs = spark.read.parquet(f"{root}/work_messages.parquet").collect()
    first = {}
    for r in msgs:
        k = (r["received_at"], r["body"])
        if r["message_id"] not in first or k < first[r["message_id"]]:
            first[r["message_id"]] = k
    expected = {m: brute_resolve(b) for m, (_, b) in first.items()}
    got = {r["message_id"]: (r["keys"], r["valid"]) for r in intake.resolve_keys(spark, root).collect()}
    assert got == expected


def test_explode_keeps_order_and_duplicates(spark):
    df = spark.createDataFrame(
        [("m1", '{"s3_keys": ["b", "a", "b"]}'), ("m2", "[1]")], "message_id string, body string"
    ).withColumn("received_at", F.current_timestamp())
    rows = sorted((r["message_id"], r["pos"], r["s3_key"]) for r in ops.explode_keys(df).collect())
    assert rows == [("m1", 0, "b"), ("m1", 1, "a"), ("m1", 2, "b")]
    q = ops.quarantine_invalid_messages(df).collect()
    assert [(r["message_id"], r["failed_keys"], r["reason"], r["body"]) for r in q] == [
        ("m2", [], "invalid_message", "[1]")
    ]


def test_earliest_delivery_body_wins(spark):
    df = spark.createDataFrame(
        [("m", '{"s3_key": "late"}', "2026-10-02 00:00:00"), ("m", '{"s3_key": "early"}', "2026-10-01 00:00:00")],
        "message_id string, body string, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    assert ops.resolve_keys(df).collect()[0]["keys"] == ["early"]


@pytest.mark.parametrize(
    "uri,bucket,key",
    [("s3://b/x/y.pdf", "b", "x/y.pdf"), ("b/k", "b", "k"), ("s3://b", "b", ""), ("s3://b/", "b", ""), ("s3://b//k", "b", "/k")],
)
def test_split_uri(spark, uri, bucket, key):
    df = spark.createDataFrame([(uri,)], "uri string")
    r = df.select(uri_bucket_key(F.col("uri")).alias("r")).collect()[0]["r"]
    assert (r["bucket"], r["key"]) == (bucket, key)


def test_dedupe_counts_messages_and_first_delivery(spark):
    root = sf("sf0.01")
    msgs = spark.read.parquet(f"{root}/work_messages.parquet").collect()
    first = {}
    for r in msgs:
        k = (r["received_at"], r["body"])
        if r["message_id"] not in first or k < first[r["message_id"]]:
            first[r["message_id"]] = k
    earliest = {}
    for r in msgs:
        earliest[r["message_id"]] = min(earliest.get(r["message_id"], r["received_at"]), r["received_at"])
    expected = {}
    for m, (_, body) in first.items():
        keys, valid = brute_resolve(body)
        for k in set(keys or []):
            n, t = expected.get(k, (0, None))
            expected[k] = (n + 1, earliest[m] if t is None else min(t, earliest[m]))
    got = {r["s3_key"]: (r["messages"], r["first_received"]) for r in intake.dedupe_batch_keys(spark, root).collect()}
    assert got == expected


def test_only_whole_json_bodies_are_json(spark):
    # Invented bodies: text after a JSON value, and a field given twice.
    bodies = {
        "2024 report.pdf": ("raw", ["2024 report.pdf"]), "true story.pdf": ("raw", ["true story.pdf"]),
        "[1] invoice.pdf": ("raw", ["[1] invoice.pdf"]), '{"s3_key": "a.pdf"} trailing': ("raw", ['{"s3_key": "a.pdf"} trailing']),
        '{"s3_key": "a.pdf", "s3_key": "b.pdf"}': ("object", ["b.pdf"]), ' {"key": "c.pdf"} ': ("object", ["c.pdf"]),
        "1, 2": ("raw", ["1, 2"]), "null": ("invalid", None), " 42 ": ("invalid", None), "": ("invalid", None), "[]": ("invalid", None),
        '"quoted"': ("invalid", None), "{}": ("object", ["{}"]),
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    kinds = {r["body"]: r["kind"] for r in mf.with_kind(df).collect()}
    keys = {r["body"]: r["keys"] for r in mf.with_resolved(df).collect()}
    assert {b: (kinds[b], keys[b]) for b in bodies} == bodies
