"""Batch readers for the workload's tables.

Each table lives at ``{root}/{name}.parquet`` (a file or a folder of files).
Every reader declares its schema, so no job depends on inference, and column
pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Work message deliveries: one row per delivery, redeliveries and repeats kept.

    ``fmt="json"`` reads ``root`` as a folder of JSON Lines message files.
    """
    if fmt == "json":
        return spark.read.schema(schemas.WORK_MESSAGES).json(root)
    return read_table(spark, root, "work_messages")


def read_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The object listing.

    ``path`` is either a table root holding ``inventory.parquet`` or, for
    ``fmt="csv"``, a CSV export with a header line.
    """
    return read_listing(spark, path if fmt == "csv" else table_path(path, "inventory"), fmt)


def read_listing(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """An object listing, as a CSV export with a header line or as Parquet.

    The schema is declared in both cases; nothing is filtered or normalised.
    """
    reader = spark.read.schema(schemas.INVENTORY)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def read_source_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_objects")


def read_ledger_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_snapshot")


def read_ledger_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_events")


def read_part_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "part_registry")


def read_worker_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "worker_reports")


def read_page_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_texts")


def read_redrive_policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "redrive_policies")


def number_table(spark: SparkSession, rows: list[tuple[int, ...]], schema: str) -> DataFrame:
    """A small table of whole numbers made on the driver.

    It is part of the plan itself. A table made from a list of rows would start
    a second set of Python workers on every executor, beside those that hold pages.
    """
    names = StructType.fromDDL(schema).names
    columns = zip(*rows) if rows else [()] * len(names)
    table = pa.table([pa.array(c, pa.int64()) for c in columns], names=names)
    return spark.createDataFrame(table).select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows, which no task has to read."""
    return spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of a table written batch by batch under ``folder/batch_id=N``, with batch_id.

    Empty when nothing has been written yet.
    """
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(folder)
        df.schema  # resolves the folder now, so a missing one is caught here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty_table(spark, f"{schema}, batch_id bigint")
