"""Streaming readers with declared schemas and bounded input per trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire import schemas

FILES_PER_TRIGGER = 1


def table_stream(
    spark: SparkSession, path: str, schema, files_per_trigger: int = FILES_PER_TRIGGER, fmt: str = "parquet"
) -> DataFrame:
    """A folder of Parquet (or JSON Lines) files read as a stream, at most
    ``files_per_trigger`` new files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    return reader.format(fmt).load(path)


def message_stream(
    spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER, fmt: str = "parquet"
) -> DataFrame:
    """Work message deliveries as they arrive (Parquet or JSON Lines files)."""
    return table_stream(spark, path, schemas.WORK_MESSAGES, files_per_trigger, fmt)


def event_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Ledger events as they are logged."""
    return table_stream(spark, path, schemas.LEDGER_EVENTS, files_per_trigger)


def report_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Worker key results as they arrive."""
    return table_stream(spark, path, schemas.WORKER_REPORTS, files_per_trigger)


def part_key_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Keys of parts as streaming ingestion writes them."""
    return table_stream(spark, path, "s3_key string", files_per_trigger)
