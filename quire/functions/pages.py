"""Arrow-batch kernels that run the PDF helper inside Spark tasks.

They are used with ``DataFrame.mapInArrow``: Spark hands each Python worker
record batches of a partition, the kernel parses each document once and yields
output batches bounded in bytes, so a large document never builds one huge
batch. One unreadable document yields an error row and never stops the others.
"""

from __future__ import annotations

import gzip
import heapq
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice, repeat

import pyarrow as pa
from pyspark import TaskContext

from quire.functions import pdf

# Output batches are flushed once their page payload reaches this many bytes.
OUTPUT_BATCH_BYTES = 4 << 20
# Pages of one document that are held while the rest of it is checked.
HELD_BYTES = 32 << 20
ERROR_LIMIT = 1024


def gzip_bytes(data: bytes, level: int = 6) -> bytes:
    """A gzip stream of data with header time 0, so equal input gives equal output."""
    return gzip.compress(data, compresslevel=level, mtime=0)


def _error_text(exc: Exception) -> str:
    text = f"{type(exc).__name__}: {exc}" if not isinstance(exc, pdf.PdfError) else str(exc)
    return text[:ERROR_LIMIT] or type(exc).__name__


def count_schema(extra: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema(
        [("s3_key", pa.string())] + extra + [("total_pages", pa.int64()), ("error", pa.string())]
    )


def count_kernel(extra: list[tuple[str, pa.DataType]]):
    """Kernel: (s3_key, content, *extra) -> (s3_key, *extra, total_pages, error)."""
    schema = count_schema(extra)
    names = [n for n, _ in extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("s3_key").to_pylist()
            totals, errors = [], []
            for value in batch.column("content"):
                try:
                    data = value.as_py()
                    if data is None:
                        raise pdf.PdfError("object not found")
                    totals.append(pdf.count_pages(data))
                    errors.append(None)
                except Exception as exc:  # any failure fails this document only
                    totals.append(None)
                    errors.append(_error_text(exc))
            cols = [pa.array(keys, pa.string())]
            cols += [batch.column(n) for n in names]
            cols += [pa.array(totals, pa.int64()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return run, schema


def split_schema(extra: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema(
        [("s3_key", pa.string())]
        + extra
        + [
            ("page_number", pa.int64()),
            ("page_bytes", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("total_pages", pa.int64()),
            ("error", pa.string()),
        ]
    )


def whole_document(make: Callable[[], Iterator[bytes]]) -> tuple[int, Iterator[bytes]]:
    """The number of pages and the pages; any page that fails raises before the first one is handed on.

    Pages beyond ``HELD_BYTES`` are not held: they are made again as they are taken.
    """
    held, size, count = [], 0, 0
    for page in make():
        count += 1
        if size < HELD_BYTES:
            held.append(page)
            size += len(page)
    return count, chain(held, islice(make(), len(held), None) if count > len(held) else ())


def split_kernel(
    extra: list[tuple[str, pa.DataType]],
    compress: bool = True,
    level: int = 6,
    read: Callable[[str], bytes | None] | None = None,
):
    """Kernel: (s3_key, content, *extra) -> page rows plus one status row per document.

    Page rows carry page_number (0-based), page_bytes (gzipped when
    ``compress``) and their length in payload_bytes; the status row has null
    page_number and carries the object's length and total_pages or the error.
    A document yields all its pages or none. With ``read`` there is no content
    column: each object is read by its key when its turn comes.
    """
    schema = split_schema(extra)
    names = [n for n, _ in extra]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: dict[str, list] = {f.name: [] for f in schema}
        size = 0

        def flush():
            cols = [pa.array(buf[f.name], f.type) for f in schema]
            for v in buf.values():
                v.clear()
            return pa.RecordBatch.from_arrays(cols, schema=schema)

        def add(*row):
            for column, value in zip(buf.values(), row):
                column.append(value)

        def pages_of(data: bytes) -> Iterator[bytes]:
            return (gzip_bytes(p, level) if compress else p for p in pdf.each_page(data))

        for batch in batches:
            keys = batch.column("s3_key").to_pylist()
            contents = map(read, keys) if read else (value.as_py() for value in batch.column("content"))
            extras = zip(*(batch.column(n).to_pylist() for n in names)) if names else repeat(())
            for key, rest, data in zip(keys, extras, contents):
                total, pages, error = None, (), None
                try:
                    if data is None:
                        raise pdf.PdfError("object not found")
                    total, pages = whole_document(partial(pages_of, data))
                except Exception as exc:  # any failure fails this document only
                    error = _error_text(exc)
                for number, payload in enumerate(pages):
                    add(key, *rest, number, payload, len(payload), None, None)
                    size += len(payload)
                    if size >= OUTPUT_BATCH_BYTES:
                        yield flush()
                        size = 0
                add(key, *rest, None, None, None if data is None else len(data), total, error)
        if buf["s3_key"]:
            yield flush()

    return run, schema


TEXT_SCHEMA = pa.schema(
    [("s3_key", pa.string()), ("page_num", pa.int64()), ("text", pa.string()), ("pages", pa.int64()), ("error", pa.string())]
)


def text_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(s3_key, content) -> a row for each page with its text, and one status row per document without a page_num."""
    for batch in batches:
        for key, content in zip(batch.column("s3_key").to_pylist(), batch.column("content")):
            texts, error = [], None
            try:
                texts = [bytes.fromhex(shown.decode()).decode("utf-8", "replace") for shown in pdf.page_texts(content.as_py() or b"")]
            except Exception as exc:  # any failure fails this document only
                error = _error_text(exc)
            rows = [(key, number, text, None, None) for number, text in enumerate(texts, 1)]
            rows.append((key, None, None, None if error else len(texts), error))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TEXT_SCHEMA)], schema=TEXT_SCHEMA)


def size_kernel(sizes: Callable[[list[str]], list[int]]) -> Callable:
    """Kernel: (s3_key) -> (s3_key, size), with the sizes that ``sizes`` finds for a list of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(sizes(batch.column(0).to_pylist()), pa.int64())
            yield pa.record_batch([batch.column(0), found], ["s3_key", "size"])

    return run


def deal_kernel(tasks: int) -> Callable:
    """Kernel: (s3_key, size) -> (s3_key, task): largest first, each to the task that has the fewest bytes so far.

    Every partition begins at another task, so that what is left over does not pile up in the first ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        table = table.sort_by([("size", "descending"), ("s3_key", "ascending")])
        start = TaskContext.get().partitionId() * 7919
        loads = [(0, k, (start + k) % tasks) for k in range(tasks)]
        chosen = []
        for size in table.column("size").to_pylist():
            held, k, task = loads[0]
            # An object takes time to open, however small it is.
            heapq.heapreplace(loads, (held + size + (64 << 10), k, task))
            chosen.append(task)
        yield pa.record_batch([table.column("s3_key").combine_chunks(), pa.array(chosen, pa.int32())], ["s3_key", "task"])

    return run


def stored_text_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kernel: (..., page_bytes) -> (..., text), the text of each gzipped one-page PDF."""

    def text(page: pa.Scalar) -> str | None:
        try:
            shown = pdf.page_texts(gzip.decompress(page.as_py()))[0]
            return bytes.fromhex(shown.decode()).decode("utf-8", "replace")
        except Exception:  # any failure leaves this page without a text only
            return None

    for batch in batches:
        texts = pa.array(map(text, batch.column("page_bytes")), pa.string())
        yield pa.record_batch([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])
