"""Document jobs: page counts, splitting, page records, packing and page-level sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas, sources
from quire.operators import ledger as led
from quire.operators import messages as msg
from quire.operators import packing as pk
from quire.operators import pages as pg
from quire.operators.joins import broadcastable, materialize, restrict
from quire.session import join_path, run_folder

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def stored_objects(spark: SparkSession, root: str) -> DataFrame:
    """The stored objects, spread over the cores."""
    return pg.spread(sources.read_source_objects(spark, root).select("s3_key", "bucket", "content"))


def materialize_split(objects: DataFrame, out_dir: str) -> DataFrame:
    """Split and gzip every document once and write the raw rows (pages and statuses).

    Pages and per-document outcomes are both derived from this one written
    table, so the PDF work never runs twice and later stages do not depend on
    the Python tasks' lineage.
    """
    return write_split(pg.document_pages(objects), out_dir)


def write_split(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write raw split rows and read them back."""
    path = join_path(out_dir, "split.parquet")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def count_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page count of every stored document, or its error."""
    return pg.count_pages(stored_objects(spark, root))


def split_pages(spark: SparkSession, root: str) -> DataFrame:
    """Standalone single-page PDFs of every readable document."""
    return pg.split_pages(stored_objects(spark, root))


def compress_pages(spark: SparkSession, root: str) -> DataFrame:
    """Gzipped single-page PDFs (split and compression fused in one task)."""
    rows = pg.split_rows(stored_objects(spark, root), compress=True)
    return pg.pages_of(rows).select("s3_key", "page_number", "page_bytes")


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """The four-column page table of every readable document."""
    rows = pg.document_pages(stored_objects(spark, root))
    return pg.page_records(pg.pages_of(rows))


def split_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Page records of every stored object; failed documents recorded with their error.

    Writes ``document_errors.parquet`` (s3_key, error) next to the split rows.
    """
    out = out_dir or run_folder(spark, "split")
    rows = materialize_split(stored_objects(spark, root), out)
    pg.statuses_of(rows).where(F.col("error").isNotNull()).select("s3_key", "bucket", "error").write.mode(
        "overwrite"
    ).parquet(join_path(out, "document_errors.parquet"))
    return pg.page_records(pg.pages_of(rows))


def page_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket: documents, pages, largest document and payload bytes of the split output."""
    rows = pg.document_pages(stored_objects(spark, root))
    return pg.page_size_profile(pg.pages_of(rows))


def counts_for(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """Page counts of the objects whose key is among ``keys`` (a small key list is broadcast into the scan)."""
    return pg.count_pages(restrict(objects, keys, "s3_key"), keep=("bucket",))


def counts_not_done(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Page counts (with bucket) of stored documents that are not done.

    Object bytes are not shuffled to find them. In order of preference: the done set is
    broadcast into the object scan; else the not-done keys (found by a join
    on keys alone) are broadcast; else every document is counted where it is
    stored and the small per-document results are filtered.
    """
    done = led.done_keys(ledger).distinct()
    if broadcastable(done):
        return pg.count_pages(objects.join(F.broadcast(done), "s3_key", "left_anti"), keep=("bucket",))
    todo = materialize(objects.select("s3_key").join(done, "s3_key", "left_anti"), "todo")
    if broadcastable(todo):
        return pg.count_pages(objects.join(F.broadcast(todo), "s3_key", "left_semi"), keep=("bucket",))
    return pg.count_pages(objects, keep=("bucket",)).join(done, "s3_key", "left_anti")


def pages_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket, for documents not done: documents, failed documents and pages."""
    counts = counts_not_done(stored_objects(spark, root), sources.read_ledger_snapshot(spark, root))
    return counts.groupBy("bucket").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.coalesce(F.sum("total_pages"), F.lit(0)).cast("bigint").alias("pages"),
    )


def document_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per requested key: skipped, failed or success with its page count."""
    keys = materialize(msg.requested_keys(sources.read_messages(spark, root)))
    ledger = sources.read_ledger_snapshot(spark, root)
    done = restrict(led.done_keys(ledger), keys, "s3_key")
    todo = keys.join(done, "s3_key", "left_anti")
    counts = counts_for(stored_objects(spark, root), todo)
    return pg.outcomes_from_counts(keys, done, counts)


def estimate_sizes(spark: SparkSession, root: str, row_overhead: int = 0) -> DataFrame:
    """Estimated byte weight of every page record."""
    rows = pg.document_pages(stored_objects(spark, root))
    return pk.estimate_sizes(pg.page_records(pg.pages_of(rows), "payload_bytes"), row_overhead)


def _records(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    rows = materialize_split(stored_objects(spark, root), out_dir)
    return pg.page_records(pg.pages_of(rows), "payload_bytes")


def assign_parts(
    spark: SparkSession, root: str, limit_bytes: int = pk.DEFAULT_LIMIT, lanes: int = 1, row_overhead: int = 0
) -> DataFrame:
    """Part number of every page record under greedy size-bounded packing."""
    records = _records(spark, root, run_folder(spark, "pack"))
    parts = pk.assign_parts(pk.estimate_sizes(records, row_overhead), limit_bytes, lanes)
    return parts.select("doc_id", "page_number", "part_seq")


def pack(
    records: DataFrame, out_dir: str, batch_id: int = 0, limit_bytes: int = pk.DEFAULT_LIMIT, lanes: int = 1,
    row_overhead: int = 0,
) -> tuple[str, DataFrame]:
    """Assign parts to page records (with payload_bytes) and write one file per part; returns the batch folder and the assignment."""
    parts = materialize(pk.assign_parts(pk.estimate_sizes(records, row_overhead), limit_bytes, lanes))
    labelled, count = pk.attach_parts(records.drop("payload_bytes"), parts, lanes)
    return pk.write_parts(labelled, join_path(out_dir, "parts"), batch_id, count), parts


def write_parts(
    spark: SparkSession, root: str, limit_bytes: int = pk.DEFAULT_LIMIT, out_dir: str | None = None
) -> DataFrame:
    """Write the page records as parts and return the rows read back from the files."""
    out = out_dir or run_folder(spark, "pack")
    batch, _ = pack(_records(spark, root, out), out, 0, limit_bytes)
    return pk.read_parts(spark, batch).select("doc_id", "page_number", "s3_source", "page_bytes")


def list_parts(
    spark: SparkSession, root: str, limit_bytes: int = pk.DEFAULT_LIMIT, out_dir: str | None = None
) -> DataFrame:
    """Write the parts and list them with row counts, sizes and documents."""
    out = out_dir or run_folder(spark, "pack")
    batch, assigned = pack(_records(spark, root, out), out, 0, limit_bytes)
    return pk.list_parts(spark, batch, assigned).select("part_seq", "part_key", "rows", "est_bytes", "docs")


def pack_parts(
    spark: SparkSession, root: str, limit_bytes: int = pk.DEFAULT_LIMIT, out_dir: str | None = None
) -> DataFrame:
    """Split, pack and write parts; one row per part with its first and last page."""
    out = out_dir or run_folder(spark, "pack")
    batch, assigned = pack(_records(spark, root, out), out, 0, limit_bytes)
    return pk.list_parts(spark, batch, assigned).select(
        "part_seq",
        "rows",
        "est_bytes",
        F.col("first.doc_id").alias("first_doc"),
        F.col("first.page_number").alias("first_page"),
        F.col("last.doc_id").alias("last_doc"),
        F.col("last.page_number").alias("last_page"),
    )


def verify_parts(spark: SparkSession, root: str, parts_dir: str) -> DataFrame:
    """Finished documents that lost or doubled pages in the part files under ``parts_dir``."""
    return pk.page_faults(pk.read_parts(spark, parts_dir), sources.read_ledger_snapshot(spark, root))


def manifest_lines(records: DataFrame, run_ts) -> DataFrame:
    """One manifest entry per page record: key, 1-based page and the run time.

    The time is written as UTC ISO-8601 with microseconds and a 'Z' suffix,
    whatever the session time zone.
    """
    return records.select(
        F.col("doc_id").alias("s3_key"),
        (F.col("page_number") + 1).cast("bigint").alias("page"),
        F.date_format(F.to_utc_timestamp(run_ts, F.current_timezone()), ISO_MICROS).alias("ts"),
    )


def append_manifest(
    spark: SparkSession, root: str, run_ts: str | None = None, manifest_dir: str | None = None
) -> DataFrame:
    """Append JSON lines for every page record to a manifest dataset; returns this run's lines."""
    ts = F.current_timestamp() if run_ts is None else F.to_timestamp(F.lit(run_ts))
    rows = pg.document_pages(stored_objects(spark, root))
    lines = manifest_lines(pg.page_records(pg.pages_of(rows)), ts)
    target = manifest_dir or join_path(run_folder(spark, "manifest"), "manifest")
    run_dir = join_path(target, f"run={uuid.uuid4().hex[:12]}")
    lines.write.mode("append").option("ignoreNullFields", "false").json(run_dir)
    return spark.read.schema(schemas.MANIFEST).json(run_dir)


def write_page_text(spark: SparkSession, root: str, out_uri: str | None = None) -> DataFrame:
    """Write the caller-supplied page text records to Parquet and read them back."""
    texts = sources.read_page_texts(spark, root).select("s3_key", "page_num", "text")
    target = out_uri or join_path(run_folder(spark, "page_text"), "page_texts.parquet")
    texts.write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.PAGE_TEXTS).parquet(target)


def extract_page_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the text of every page of the stored documents as page text records and return them.

    Next to ``page_texts.parquet`` it writes ``document_errors.parquet`` (s3_key,
    error) and, as the last step, ``outbox``: one JSON message per finished document.
    """
    out = out_dir or run_folder(spark, "extract")
    rows = materialize(pg.page_texts(stored_objects(spark, root)), "texts")
    target = join_path(out, "page_texts.parquet")
    rows.where("page_num is not null").select("s3_key", "page_num", "text").write.mode("overwrite").parquet(target)
    documents = rows.where("page_num is null")
    documents.where("error is not null").select("s3_key", "error").write.mode("overwrite").parquet(
        join_path(out, "document_errors.parquet")
    )
    finished = documents.where("error is null").select(F.to_json(F.struct("s3_key", "pages")).alias("body"))
    finished.write.mode("overwrite").parquet(join_path(out, "outbox"))
    return spark.read.schema(schemas.PAGE_TEXTS).parquet(target)


# Reference SQL (DuckDB): what write_page_text returns; tests compare the job with it.
WRITE_PAGE_TEXT_SQL = "SELECT s3_key, page_num, text FROM page_texts"
