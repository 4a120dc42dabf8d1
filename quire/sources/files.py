"""Small files and folders on any file system that Spark can reach: records, not data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    fs, where = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def claim_name(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if there is one already."""
    fs, where = _at(spark, path)
    fs.mkdirs(where.getParent())
    return fs.createNewFile(where)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A text file that is either whole or not there: written under another name, then renamed."""
    fs, where = _at(spark, path)
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, where):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, where = _at(spark, path)
    stream = fs.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all that is in it. Callers pass only folders that they made themselves."""
    fs, where = _at(spark, folder)
    fs.delete(where, True)
