"""Incremental ingestion of landed log files with Structured Streaming."""

from usagelens.streaming.ingest import start_log_stream

__all__ = ["start_log_stream"]
