"""quire: PDF document ingestion as Spark jobs.

Work messages name PDF objects; the library resolves them to object keys, skips
documents the ledger already shows as done, splits the rest into gzipped
single-page PDFs, packs those into size-bounded Parquet parts, registers and
announces the parts, and keeps the per-document status ledger, retries and dead
letters as ordinary tables.

Layout:
    sources    readers for the input tables, with declared schemas
    functions  column expressions and the per-row PDF/gzip helpers
    operators  DataFrame -> DataFrame building blocks
    plans      batch jobs that read tables and compose operators
    streaming  Structured Streaming versions of the jobs
"""

__all__ = ["schemas", "session"]
