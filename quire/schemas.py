"""Declared schemas of every input and output table. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


WORK_MESSAGES = _s(
    ("message_id", StringType()),
    ("queue", StringType()),
    ("body", StringType()),
    ("receive_count", IntegerType()),
    ("sent_at", TimestampType()),
    ("received_at", TimestampType()),
)

INVENTORY = _s(
    ("bucket", StringType()),
    ("key", StringType()),
    ("size_bytes", LongType()),
    ("last_modified", TimestampType()),
    ("etag", StringType()),
    ("storage_class", StringType()),
)

SOURCE_OBJECTS = _s(
    ("s3_key", StringType()),
    ("bucket", StringType()),
    ("content", BinaryType()),
    ("content_type", StringType()),
    ("last_modified", TimestampType()),
)

LEDGER = _s(
    ("s3_key", StringType()),
    ("status", StringType()),
    ("attempts", LongType()),
    ("pages_processed", LongType()),
    ("total_pages", LongType()),
    ("last_error", StringType()),
    ("last_updated", TimestampType()),
)

LEDGER_EVENTS = _s(
    ("s3_key", StringType()),
    ("kind", StringType()),
    ("n", LongType()),
    ("error", StringType()),
    ("ts", TimestampType()),
    ("seq", LongType()),
)

PART_REGISTRY = _s(
    ("s3_key", StringType()),
    ("status", StringType()),
    ("timestamp", LongType()),
)

WORKER_REPORTS = _s(
    ("message_id", StringType()),
    ("pos", IntegerType()),
    ("s3_key", StringType()),
    ("ok", BooleanType()),
    ("receive_count", IntegerType()),
    ("ts", TimestampType()),
    ("worker", StringType()),
    ("error", StringType()),
)

PAGE_TEXTS = _s(
    ("s3_key", StringType()),
    ("page_num", LongType()),
    ("text", StringType()),
)

REDRIVE_POLICIES = _s(
    ("queue", StringType()),
    ("dead_letter_queue", StringType()),
    ("max_receive_count", IntegerType()),
)

# Outputs.
PAGE_ROWS = _s(
    ("doc_id", StringType()),
    ("page_number", LongType()),
    ("s3_source", StringType()),
    ("page_bytes", BinaryType()),
)

OUTCOMES = _s(
    ("s3_key", StringType()),
    ("status", StringType()),
    ("pages", LongType()),
    ("reason", StringType()),
    ("error", StringType()),
)

DEAD_LETTERS = _s(
    ("message_id", StringType()),
    ("failed_keys", ArrayType(StringType())),
    ("reason", StringType()),
    ("body", StringType()),
)

OUTBOX = _s(("body", StringType()))

MANIFEST = _s(("s3_key", StringType()), ("page", LongType()), ("ts", StringType()))

TABLES = {
    "work_messages": WORK_MESSAGES,
    "inventory": INVENTORY,
    "source_objects": SOURCE_OBJECTS,
    "ledger_snapshot": LEDGER,
    "ledger_events": LEDGER_EVENTS,
    "part_registry": PART_REGISTRY,
    "worker_reports": WORKER_REPORTS,
    "page_texts": PAGE_TEXTS,
    "redrive_policies": REDRIVE_POLICIES,
}


def ddl(schema: StructType) -> str:
    """A schema as a DDL column list, e.g. 's3_key string, n bigint'."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
