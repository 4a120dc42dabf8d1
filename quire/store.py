"""The page store: tables that runs add to under one folder.

Every run is a batch with a number of its own and writes its rows of a table to
``{table}/batch_id=N``. Its last step is a small record; readers see only batches
that have one. A run that stops half-way leaves rows that nobody reads, and the
next one gets a new number, so no run can harm another's rows.

Nothing is changed in place. A batch that writes a document anew names it in
``replaced``, which hides its older pages; one that writes parts anew names the
old ones in ``retired``. The ledger and the registry hold the rows that a batch
changed, and the newest row of a key counts. ``fold`` writes all newest rows as
one batch, before which nobody has to read these two tables.

Numbers are claimed by creating a file, so two runs never share one where the
file system creates files atomically. Still, a run sees only what was committed
when it began: let runs that may name the same documents follow each other.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire import schemas
from quire.operators.joins import FEW_KEYS, broadcastable, restrict
from quire.schemas import ddl
from quire.session import join_path
from quire.sources import files
from quire.sources.tables import empty_table, read_batches

STORED = {
    "outcomes": "s3_key string, status string, pages bigint, reason string, error string, size_bytes bigint",
    "names": "name string, s3_key string, status string, pages bigint, reason string, error string",
    "parts": f"{ddl(schemas.PAGE_ROWS)}, lane int, part_seq bigint",
    "part_list": "s3_key string, rows bigint, est_bytes bigint",
    "registry": "s3_key string, status string, timestamp bigint",
    "outbox": "body string",
    "ledger": ddl(schemas.LEDGER),
    "ledger_events": "s3_key string, ord bigint, kind string, n bigint, error string, ts timestamp, seq bigint",
    "deliveries": "message_id string, receive_count int, skipped bigint, succeeded bigint, failed bigint, "
    "failed_keys array<string>, verdict string, last_ts timestamp",
    "dead_letters": ddl(schemas.DEAD_LETTERS),
    "retries": f"{ddl(schemas.WORK_MESSAGES)}, eligible_at timestamp",
    "page_texts": ddl(schemas.PAGE_TEXTS),
    "consumed": "s3_key string, status string, pages bigint, characters bigint",
    "merged_parts": "s3_key string, first_key string, merged bigint, rows bigint, est_bytes bigint",
    "actions": "s3_key string, action string, status string",
    "replaced": "s3_key string",
    "retired": "s3_key string",
}
# Batches recorded in one folder.
IN_A_FOLDER = 1000


@dataclass
class Batch:
    """A run that is under way."""

    store: Store
    id: int
    tables: list[str] = field(default_factory=list)

    def write(self, table: str, rows: DataFrame, **options: str) -> DataFrame:
        """Write this batch's rows of a table once, and read them back."""
        path = join_path(self.store.root, table, f"batch_id={self.id}")
        rows.select(*_names(table)).write.options(**options).parquet(path)
        self.tables.append(table)
        return self.store.spark.read.schema(STORED[table]).parquet(path)

    def part_key(self, lane: Column | str = "lane", part_seq: Column | str = "part_seq") -> Column:
        """The key of one of this batch's parts: its folder."""
        folder = join_path(self.store.root, "parts", f"batch_id={self.id}")
        return F.format_string("%s/lane=%d/part_seq=%d", F.lit(folder), lane, part_seq)

    def list_parts(self, assigned: DataFrame) -> DataFrame:
        """Write the keys, rows and sizes of the parts that this batch wrote by an assignment."""
        parts = assigned.groupBy("lane", "part_seq").agg(F.count(F.lit(1)).alias("rows"), F.sum("est_bytes").cast("bigint").alias("est_bytes"))
        self.tables.append("parts")
        return self.write("part_list", parts.withColumn("s3_key", self.part_key()))

    def commit(self, kind: str, **facts: object) -> None:
        """Show the batch to readers: the last step of a run."""
        self.store._record(self.id, {"kind": kind, "tables": self.tables, **facts})


def _names(table: str) -> list[str]:
    return StructType.fromDDL(STORED[table]).names


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._known: dict[int, dict] = {}

    # -- batches -----------------------------------------------------------
    def _folder(self, batch_id: int) -> str:
        return join_path(self.root, "batches", f"{batch_id // IN_A_FOLDER:06d}")

    def begin(self) -> Batch:
        """The next batch. Its number is greater than that of any batch before it, finished or not."""
        groups = files.names_in(self.spark, join_path(self.root, "batches"))
        last = files.names_in(self.spark, join_path(self.root, "batches", groups[-1])) if groups else []
        number = int(last[-1].split(".")[0]) + 1 if last else 0
        while not files.claim_name(self.spark, f"{self._folder(number)}/{number:09d}.begun"):
            number += 1
        return Batch(self, number)

    def _record(self, batch_id: int, facts: dict) -> None:
        kind = "fold" if facts["kind"] == "fold" else "done"
        files.write_text(self.spark, f"{self._folder(batch_id)}/{batch_id:09d}.{kind}", json.dumps(facts))

    def _finished(self, since_fold: bool = False) -> list[int]:
        """Numbers of all committed batches, or of those from the last fold on, in order."""
        out: list[int] = []
        for group in reversed(files.names_in(self.spark, join_path(self.root, "batches"))):
            for name in reversed(files.names_in(self.spark, join_path(self.root, "batches", group))):
                number, kind, *draft = name.split(".")
                if kind == "begun" or draft:
                    continue
                out.append(int(number))
                if since_fold and kind == "fold":
                    return out[::-1]
        return out[::-1]

    def since_fold(self) -> list[int]:
        """Numbers of the last fold and of the batches committed since."""
        return self._finished(since_fold=True)

    def record(self, batch_id: int) -> dict:
        """What a committed batch recorded."""
        if batch_id not in self._known:
            folder = self._folder(batch_id)
            name = next(n for n in files.names_in(self.spark, folder) if n.split(".")[0] == f"{batch_id:09d}" and n[-4:] in ("done", "fold"))
            self._known[batch_id] = json.loads(files.read_text(self.spark, f"{folder}/{name}"))
        return self._known[batch_id]

    def batches(self, kind: str | None = None) -> list[int]:
        """Numbers of committed batches, of one kind if given."""
        return [b for b in self._finished() if kind is None or self.record(b)["kind"] == kind]

    def epochs(self) -> dict[str, int]:
        """The last micro-batch that each stream committed."""
        out: dict[str, int] = {}
        for batch_id in self._finished(since_fold=True):
            out |= self.record(batch_id).get("epochs", {})
        return out

    def returned(self) -> list[int]:
        """Batches that gave back messages which no later batch has taken up again."""
        out: set[int] = set()
        for batch_id in self._finished(since_fold=True):
            facts = self.record(batch_id)
            out |= {*facts.get("returned", ()), *([batch_id] if "retries" in facts["tables"] else ())}
            out -= {*facts.get("taken_up", ())}
        return sorted(out)

    # -- tables ------------------------------------------------------------
    def committed(self, batch_id: Column) -> Column:
        """Whether a number is that of a committed batch."""
        done = self._finished()
        folder = join_path(self.root, "batches")
        begun = {int(n.split(".")[0]) for g in files.names_in(self.spark, folder) for n in files.names_in(self.spark, join_path(folder, g))}
        return (batch_id <= (done[-1] if done else -1)) & ~batch_id.isin(sorted(begun - set(done)))

    def read(self, table: str) -> DataFrame:
        """Rows that all committed batches wrote to a table, with their batch_id."""
        rows = read_batches(self.spark, join_path(self.root, table), STORED[table])
        return rows.where(self.committed(F.col("batch_id")))

    def _changes(self, table: str) -> DataFrame:
        """Rows of a folded table from the last fold on; only the folders of these batches are listed."""
        return self.rows_of(table, [b for b in self._finished(since_fold=True) if table in self.record(b)["tables"]])

    def rows_of(self, table: str, ids: list[int]) -> DataFrame:
        """Rows that these committed batches, each of which wrote to the table, added to it; no other folder is listed."""
        folder = join_path(self.root, table)
        if not ids:
            return empty_table(self.spark, f"{STORED[table]}, batch_id bigint")
        reader = self.spark.read.schema(f"{STORED[table]}, batch_id bigint").option("basePath", folder)
        return reader.parquet(*(f"{folder}/batch_id={b}" for b in ids))

    def _newest(self, table: str, first: DataFrame | None, keys: DataFrame | None) -> DataFrame:
        rows = self._changes(table)
        folded = (self._finished(since_fold=True) or [None])[0]
        if first is not None and (folded is None or self.record(folded)["kind"] != "fold"):
            rows = rows.unionByName(first.select(*_names(table), F.lit(-1).cast("bigint").alias("batch_id")))
        if keys is not None:
            rows = restrict(rows, keys, "s3_key", few=FEW_KEYS)
        others = [c for c in _names(table) if c != "s3_key"]
        newest = rows.groupBy("s3_key").agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
        return newest.select("s3_key", "row.*")

    def ledger(self, snapshot: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The state of every document, or of those among ``keys``.

        ``snapshot`` is the ledger that the store began with. It counts until the first fold, which takes it in.
        """
        return self._newest("ledger", snapshot, keys)

    def registry(self, keys: DataFrame | None = None) -> DataFrame:
        """The newest row of every part that the store registered."""
        return self._newest("registry", None, keys)

    def pages(self, batches: list[int] | None = None) -> DataFrame:
        """Page rows as readers find them, with their part_key: no page that was replaced, no part that was retired.

        ``batches`` limits the rows to those that some batches wrote.
        """
        rows = self.read("parts")
        if batches is not None:
            rows = rows.where(F.col("batch_id").isin(batches))
        folder = [F.lit(join_path(self.root, "parts")), "batch_id", "lane", "part_seq"]
        rows = rows.withColumn("part_key", F.format_string("%s/batch_id=%d/lane=%d/part_seq=%d", *folder))
        replaced = self.read("replaced").groupBy(F.col("s3_key").alias("doc_id")).agg(F.max("batch_id").alias("since"))
        retired = self.read("retired").select(F.col("s3_key").alias("part_key")).distinct()
        if broadcastable(replaced):
            replaced = F.broadcast(replaced)
        if broadcastable(retired):
            retired = F.broadcast(retired)
        rows = rows.join(replaced, "doc_id", "left").where("since is null or batch_id >= since")
        return rows.join(retired, "part_key", "left_anti").select(*schemas.PAGE_ROWS.names, "part_key")

    def fold(self, snapshot: DataFrame | None = None) -> DataFrame:
        """Write the newest rows of the ledger and the registry as one batch; later reads begin there. Returns the ledger.

        Rows lie in the order of their keys, with a Bloom filter for each row group, so a lookup reads few of them.
        """
        batch = self.begin()
        epochs, returned = self.epochs(), self.returned()
        ledger = self.ledger(snapshot).repartitionByRange("s3_key").sortWithinPartitions("s3_key")
        written = batch.write("ledger", ledger, **{"parquet.bloom.filter.enabled#s3_key": "true"})
        batch.write("registry", self.registry())
        batch.commit("fold", epochs=epochs, returned=returned)
        return written

