"""Page jobs: count, split, compress and describe the pages of stored documents.

The PDF work runs in Arrow-batched Python tasks (``mapInArrow``), to which the
objects are dealt evenly first.
Only the small per-document results and the page rows leave those tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from quire.functions import pages as kernels
from quire.functions.uris import source_uri
from quire.operators.joins import materialize
from quire.session import ship_package
from quire.sources.objects import ObjectStore

_ARROW_TO_DDL = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
STATUS_SKIPPED = "skipped"
REASON_DONE = "already_done"


# Bytes of rows that a task hands to Python at once. Rows hold whole objects, so their number says little about their size.
BATCH_BYTES = 4 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare(spark: SparkSession) -> None:
    """Ship this package and bound the size of batches; a bound that the session sets itself is left alone."""
    ship_package(spark)
    if spark.conf.get(_BATCH_CONF, None) is None:
        spark.conf.set(_BATCH_CONF, BATCH_BYTES)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {_ARROW_TO_DDL[f.type]}" for f in schema)


def _extra(objects: DataFrame, names: list[str]) -> list[tuple[str, pa.DataType]]:
    kinds = dict(objects.dtypes)
    out = []
    for n in names:
        if kinds[n] != "string":
            raise ValueError(f"pass-through column {n} must be a string")
        out.append((n, pa.string()))
    return out


# Tasks for each core, so that one with many large documents holds up few others.
TASKS_A_CORE = 4


def spread(objects: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Stored objects, or those ``chosen`` from them, dealt out by key hash for the PDF tasks that follow.

    ``objects`` is a plain scan: its partitions are known without running
    anything. Their number says little about how the documents lie in them: a
    row group is read whole by one task, however many share its file. Splitting
    a document takes far longer than moving it, so the bytes are shuffled once.
    """
    cores = objects.sparkSession.sparkContext.defaultParallelism
    tasks = max(TASKS_A_CORE * cores, objects.rdd.getNumPartitions())
    return (objects if chosen is None else chosen).repartition(tasks, "s3_key")


def count_pages(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(s3_key, *keep, total_pages, error) for every row of objects.

    ``objects`` has s3_key and content (null content: object not found). Only
    the key and page count leave the task that read the bytes.
    """
    _prepare(objects.sparkSession)
    extra = _extra(objects, list(keep))
    run, schema = kernels.count_kernel(extra)
    cols = ["s3_key", "content", *keep]
    return objects.select(*cols).mapInArrow(run, _ddl(schema))


def split_rows(objects: DataFrame, keep: tuple[str, ...] = (), compress: bool = True) -> DataFrame:
    """Raw split output: page rows and one status row per document.

    Page rows have a non-null page_number; status rows have total_pages or an
    error. Callers materialise this once and derive pages and outcomes from it.
    """
    _prepare(objects.sparkSession)
    extra = _extra(objects, list(keep))
    run, schema = kernels.split_kernel(extra, compress=compress)
    cols = ["s3_key", "content", *keep]
    return objects.select(*cols).mapInArrow(run, _ddl(schema))


# Object bytes that one task reads, and keys whose sizes one task looks up and deals out.
TASK_BYTES = 128 << 20
DEALT_KEYS = 10_000


def deal_by_size(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """Distinct ``keys`` in partitions that hold about equally many bytes of the store's objects.

    Only names and sizes are looked up. Each object, largest first, goes to the
    partition that has the fewest bytes so far, so only an object that is itself
    larger than a partition's share makes one stand out.
    """
    spark = keys.sparkSession
    _prepare(spark)
    named = materialize(keys.select("s3_key").distinct(), "named")
    lookups = -(-max(named.count(), 1) // DEALT_KEYS)
    sizes = materialize(named.repartition(lookups).mapInArrow(kernels.size_kernel(store.sizes()), "s3_key string, size bigint"), "sizes")
    count, total = sizes.agg(F.count(F.lit(1)), F.sum("size")).collect()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // TASK_BYTES))
    tasks = max(min(tasks, count), 1)
    dealt = sizes.coalesce(lookups).mapInArrow(kernels.deal_kernel(tasks), "s3_key string, task int")
    return dealt.repartitionById(tasks, "task").select("s3_key")


def split_stored(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """``document_pages`` of the distinct ``keys``, each read from the store by the task that splits it.

    Object bytes are never a column.
    """
    run, schema = kernels.split_kernel([("bucket", pa.string())], read=store.reader())
    return deal_by_size(keys, store).withColumn("bucket", F.lit(store.bucket)).mapInArrow(run, _ddl(schema))


def page_texts(objects: DataFrame) -> DataFrame:
    """The text of every page, numbered from 1, and one row per document without a page_num: its pages or its error."""
    _prepare(objects.sparkSession)
    return objects.select("s3_key", "content").mapInArrow(kernels.text_kernel, _ddl(kernels.TEXT_SCHEMA))


def stored_page_texts(pages: DataFrame) -> DataFrame:
    """(part_key, s3_key, page_num from 1, text) of stored page rows; a page whose text cannot be read has a null text."""
    _prepare(pages.sparkSession)
    rows = pages.select("part_key", F.col("doc_id").alias("s3_key"), (F.col("page_number") + 1).alias("page_num"), "page_bytes")
    return rows.mapInArrow(kernels.stored_text_kernel, "part_key string, s3_key string, page_num bigint, text string")


def pages_of(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("page_number").isNotNull()).drop("total_pages", "error")


def statuses_of(rows: DataFrame) -> DataFrame:
    """One row per document: total_pages or error, and the object's length in size_bytes (null if missing)."""
    return rows.where(F.col("page_number").isNull()).drop("page_number", "page_bytes").withColumnRenamed("payload_bytes", "size_bytes")


def split_pages(objects: DataFrame) -> DataFrame:
    """(s3_key, page_number, page_pdf): standalone one-page PDFs, uncompressed."""
    rows = split_rows(objects, compress=False)
    return pages_of(rows).select("s3_key", "page_number", F.col("page_bytes").alias("page_pdf"))


@pandas_udf(BinaryType())
def gzip_udf(payload):
    return payload.map(lambda b: None if b is None else kernels.gzip_bytes(b))


def compress_pages(pages: DataFrame, col: str = "page_pdf") -> DataFrame:
    """Gzip each page payload on its own (header time 0): adds page_bytes."""
    _prepare(pages.sparkSession)
    return pages.withColumn("page_bytes", gzip_udf(F.col(col))).drop(col)


def page_records(pages: DataFrame, *keep: str) -> DataFrame:
    """The four-column page table: doc_id, page_number, s3_source, page_bytes; then the columns ``keep``.

    ``pages`` carries s3_key, bucket, page_number and page_bytes.
    """
    return pages.select(
        F.col("s3_key").alias("doc_id"),
        F.col("page_number").cast("bigint").alias("page_number"),
        source_uri(F.col("bucket"), F.col("s3_key")).alias("s3_source"),
        F.col("page_bytes"),
        *keep,
    )


def document_pages(objects: DataFrame) -> DataFrame:
    """Split and compress every document into page records plus status rows.

    Returns the raw rows (with bucket kept) for callers that need both page
    records and per-document results from one pass over the bytes.
    """
    return split_rows(objects, keep=("bucket",), compress=True)


def outcomes_from_counts(keys: DataFrame, done: DataFrame, counts: DataFrame) -> DataFrame:
    """One outcome per requested key.

    keys: s3_key. done: s3_key of documents already done. counts: s3_key,
    total_pages, error for the keys that were processed (missing keys may be
    absent). Skipped beats failed beats success.
    """
    k = keys.select("s3_key").distinct()
    d = done.select("s3_key").distinct().withColumn("_done", F.lit(True))
    c = counts.select("s3_key", "total_pages", "error")
    j = k.join(d, "s3_key", "left").join(c, "s3_key", "left")
    skipped = F.coalesce(F.col("_done"), F.lit(False))
    failed = F.col("total_pages").isNull()
    status = (
        F.when(skipped, F.lit(STATUS_SKIPPED))
        .when(failed, F.lit(STATUS_FAILED))
        .otherwise(F.lit(STATUS_SUCCESS))
    )
    return j.select(
        "s3_key",
        status.alias("status"),
        F.when(~skipped & ~failed, F.col("total_pages")).alias("pages"),
        F.when(skipped, F.lit(REASON_DONE)).alias("reason"),
        F.when(~skipped & failed, F.coalesce(F.col("error"), F.lit("object not found"))).alias("error"),
    )


def page_size_profile(pages: DataFrame) -> DataFrame:
    """Per bucket: documents, pages, largest document and payload bytes.

    ``pages`` carries bucket, s3_key and payload_bytes, as the split output does.
    """
    per_doc = pages.groupBy("bucket", "s3_key").agg(
        F.count("*").alias("pages"), F.sum("payload_bytes").alias("payload_bytes")
    )
    return per_doc.groupBy("bucket").agg(
        F.count("*").alias("documents"),
        F.sum("pages").alias("pages"),
        F.max("pages").alias("max_pages"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
