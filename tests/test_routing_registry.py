import pytest
from pyspark.sql import functions as F

from quire.operators import registry as reg
from quire.operators import routing as rt
from quire.plans import documents, intake, registry
from tests.conftest import sf
from tests.helpers import assert_same

REPORTS = "message_id string, pos int, s3_key string, ok boolean, receive_count int, ts string"


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORTS).withColumn("ts", F.to_timestamp("ts"))


def test_verdicts(spark):
    df = reports(
        spark,
        [
            ("ok", 0, "a", True, 5, "2026-10-01 00:00:00"),
            ("retry", 0, "a", False, None, "2026-10-01 00:00:00"),
            ("retry2", 0, "a", None, 2, "2026-10-01 00:00:00"),
            ("dead", 0, "x", False, 3, "2026-10-01 00:00:00"),
            ("dead", 1, "y", True, 3, "2026-10-01 00:00:01"),
            ("dead", 2, "z", False, 3, "2026-10-01 00:00:02"),
        ],
    )
    v = {(r["message_id"], r["receive_count"]): r["verdict"] for r in rt.settle_messages(df).collect()}
    assert v == {("ok", 5): "ack", ("retry", 1): "retry", ("retry2", 2): "retry", ("dead", 3): "dead"}
    settled = {r["message_id"]: r for r in rt.settle_deliveries(df).collect()}
    assert settled["dead"]["failed_keys"] == ["x", "z"]
    assert settled["ok"]["failed_keys"] == [] and settled["ok"]["retry_at"] is None
    assert str(settled["retry"]["retry_at"]).endswith("00:00:30")


@pytest.mark.parametrize(
    "job,sql",
    [
        (registry.flag_enqueued, registry.FLAG_ENQUEUED_SQL),
        (registry.registry_status_summary, registry.REGISTRY_STATUS_SUMMARY_SQL),
        (intake.read_messages, intake.READ_MESSAGES_SQL),
        (intake.read_inventory, intake.READ_INVENTORY_SQL),
        (intake.listing_gaps, intake.LISTING_GAPS_SQL),
        (intake.source_uris, intake.SOURCE_URIS_SQL),
        (documents.write_page_text, documents.WRITE_PAGE_TEXT_SQL),
    ],
)
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, name):
    assert_same(job(spark, sf(name)), sf(name), sql)


def test_retry_candidates_respect_as_of(spark):
    df = reports(
        spark,
        [("m", 0, "a", False, 1, "2026-11-30 23:59:00"), ("n", 0, "a", False, 1, "2026-11-30 23:59:45")],
    )
    got = rt.retry_candidates(df, F.lit("2026-12-01 00:00:00").cast("timestamp")).collect()
    assert [(r["message_id"], r["next_receive_count"]) for r in got] == [("m", 2)]


def test_registry_is_insert_only(spark):
    registry_df = spark.createDataFrame(
        [("p1", "done", 1), ("p2", None, 2), ("p3", "ENQUEUED", 3)], "s3_key string, status string, timestamp bigint"
    )
    keys = spark.createDataFrame([("p1",), ("p2",), ("p4",), ("p4",)], "s3_key string")
    ts = F.lit("2026-12-01T00:00:00Z").cast("timestamp")
    added = reg.register_parts(keys, registry_df, ts).collect()
    assert [(r["s3_key"], r["status"], r["timestamp"]) for r in added] == [("p4", "enqueued", 1796083200)]
    bodies = sorted(r["body"] for r in reg.notify_parts(keys).collect())
    assert bodies == ['{"s3_key":"p1"}', '{"s3_key":"p2"}', '{"s3_key":"p4"}']
    flags = {r["s3_key"]: r["enqueued"] for r in reg.flag_enqueued(registry_df).collect()}
    assert flags == {"p1": False, "p2": False, "p3": False}
