"""Readers for the input tables, always under a declared schema."""

from quire.sources.tables import (
    read_inventory,
    read_ledger_events,
    read_ledger_snapshot,
    read_listing,
    read_messages,
    read_page_texts,
    read_part_registry,
    read_redrive_policies,
    read_source_objects,
    read_table,
    read_worker_reports,
)

__all__ = [
    "read_inventory",
    "read_ledger_events",
    "read_ledger_snapshot",
    "read_listing",
    "read_messages",
    "read_page_texts",
    "read_part_registry",
    "read_redrive_policies",
    "read_source_objects",
    "read_table",
    "read_worker_reports",
]
