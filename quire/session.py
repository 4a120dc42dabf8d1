"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from quire.sources.files import remove_folder

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "quire") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local session may leave it unset; it then gets a fresh local folder,
    which is also registered for checkpoint(). Elsewhere that would be a folder
    that executors do not see, so the job stops here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quire-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_temporary: ContextVar[str | None] = ContextVar("temporary", default=None)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run's written outputs."""
    return f"{_temporary.get() or checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that are materialised inside the block are deleted at its end; what it returns must not read them."""
    if _temporary.get():
        yield
        return
    folder = run_folder(spark, "run")
    token = _temporary.set(folder)
    try:
        yield
    finally:
        _temporary.reset(token)
        remove_folder(spark, folder)


def join_path(*parts: str) -> str:
    """Join path or URI segments without producing empty segments."""
    head, *rest = [p for p in parts if p]
    out = head.rstrip("/")
    for p in rest:
        out += "/" + p.strip("/")
    return out


_shipped: set = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application.

    Python stages (PDF kernels, packing kernels, keyed state) run code from this
    package on the executors; the package is zipped on the driver and added
    with ``addPyFile``, so jobs work whatever the workers' own paths are.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="quire-package-")
        archive = shutil.make_archive(
            os.path.join(folder, "quire"), "zip", root_dir=os.path.dirname(package_dir), base_dir="quire"
        )
        sc.addPyFile(archive)
        _shipped.add(key)
