"""Writers: text and Parquet outputs that replace only folders this library wrote,
and the idempotent per-micro-batch writer used by the streaming jobs."""

from scoreline.sinks.files import require_new, write_batch, write_table, write_text

__all__ = ["require_new", "write_batch", "write_table", "write_text"]
