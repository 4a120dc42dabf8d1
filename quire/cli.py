"""Command line: run the ingestion worker as a stream or a batch, and the table jobs.

    python -m quire ingest-stream --root TABLES --messages INCOMING --out STORE --checkpoint CK
    python -m quire ingest-batch --root TABLES --out STORE
    python -m quire ingest-retries --root TABLES --out STORE
    python -m quire sync-listing --root TABLES --listing LISTING.csv --out STORE
    python -m quire repair --root TABLES --out STORE
    python -m quire compact-ledger --root TABLES --out STORE
    python -m quire settle --root TABLES --out OUT

Runs that name the same store add to it and see what earlier ones finished.
Under spark-submit the session comes from the submitted configuration; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import sources
from quire.operators import messages as msg
from quire.plans import ingest, ledger, routing
from quire.sources.objects import ObjectStore
from quire.store import Store
from quire.streaming import jobs
from quire.streaming import sources as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quire", description="PDF ingestion jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, text: str, out: str = "folder of the page store") -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=text)
        c.add_argument("--root", required=True, help="folder of the input tables (objects, ledger, registry)")
        c.add_argument("--out", required=True, help=out)
        return c

    s = command("ingest-stream", "ingest work messages continuously, failed ones again once they are due")
    s.add_argument("--messages", required=True, help="folder where message files arrive")
    s.add_argument("--format", default="parquet", choices=["parquet", "json"])
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--files-per-trigger", type=int, default=10)
    s.add_argument("--interval", default="30 seconds", help="trigger interval")
    s.add_argument("--once", action="store_true", help="process what is there and stop; leave retries to ingest-retries")

    b = command("ingest-batch", "ingest the work_messages table as one batch")
    b.add_argument("--uris", action="store_true", help="keys that start with s3:// name an object in its bucket")
    r = command("ingest-retries", "ingest again the failed messages whose retry is due")
    y = command("sync-listing", "ingest new and changed objects of a listing and withdraw those no longer listed")
    y.add_argument("--listing", required=True, help="the listing file")
    y.add_argument("--format", default="csv", choices=["csv", "parquet"])
    x = command("repair", "split finished documents again whose stored pages were lost or doubled")
    for c in (s, b, r, y, x):
        c.add_argument("--limit-bytes", type=int, default=128 << 20, help="size from which a part is closed")
        c.add_argument("--store", help="URI of the object store's folder; each named object is read by its key")
        c.add_argument("--bucket", default="", help="bucket name that page rows record for the store's objects")

    command("compact-ledger", "fold a page store's ledger; without a store there, the event log onto the snapshot")
    command("settle", "verdicts, due retries and dead letters from worker reports", "folder for the results")
    return p


def _session() -> SparkSession:
    """The session that the submitted configuration describes; Spark's own default is a local one."""
    return SparkSession.builder.appName("quire").getOrCreate()


def _report(rows: DataFrame, column: str) -> None:
    for row in rows.groupBy(column).count().orderBy(column).collect():
        print(f"{row[column]}\t{row['count']}")


def _ingest_stream(spark: SparkSession, args: argparse.Namespace, inputs: tuple) -> None:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    messages = streams.message_stream(spark, args.messages, args.files_per_trigger, args.format)
    query = jobs.ingest_stream(
        spark, messages, *inputs, args.out, args.checkpoint, args.limit_bytes, trigger, retry=not args.once
    )
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = _session()
    if args.command == "settle":
        _report(routing.settle_deliveries(spark, args.root, args.out), "verdict")
        return 0
    snapshot = sources.read_ledger_snapshot(spark, args.root)
    if args.command == "compact-ledger":
        store = Store(spark, args.out)
        folded = store.fold(snapshot) if store.since_fold() else ledger.compact_ledger(spark, args.root, args.out)
        print(folded.count(), "documents")
        return 0
    objects = ObjectStore(args.store, args.bucket) if args.store else None
    registry = sources.read_part_registry(spark, args.root)
    inputs = (objects or sources.read_source_objects(spark, args.root), snapshot, registry)
    if args.command == "ingest-stream":
        _ingest_stream(spark, args, inputs)
    elif args.command == "ingest-batch" and args.uris:
        names = msg.requested_keys(sources.read_messages(spark, args.root)).select(F.col("s3_key").alias("name"))
        _report(ingest.ingest_uris(spark, names, *inputs, args.out, args.limit_bytes), "status")
    elif args.command == "ingest-batch":
        _report(ingest.ingest_batch(spark, args.root, args.out, args.limit_bytes, store=objects), "status")
    elif args.command == "ingest-retries":
        _report(ingest.ingest_retries(spark, args.root, None, args.out, args.limit_bytes, objects), "verdict")
    elif args.command == "sync-listing":
        listing = sources.read_listing(spark, args.listing, args.format)
        _report(ingest.sync_listing(spark, listing, *inputs, args.out, args.limit_bytes), "action")
    elif args.command == "repair":
        _report(ingest.repair_parts(spark, *inputs, args.out, args.limit_bytes), "status")
    return 0


if __name__ == "__main__":
    sys.exit(main())
