"""lakeward: data-platform jobs as Spark DataFrame operators.

Ingest files and tables, validate and profile them, protect personal columns,
compute snapshot deltas and keyed loads, render rows into text documents and
chunks, archive message topics and plan file transfers, all as lazily planned
Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
