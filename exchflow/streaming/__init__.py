"""Incremental ingestion with Structured Streaming and checkpoints."""

from exchflow.streaming.ingest import (
    IngestRun,
    incremental_ingest,
    stream_daily_line_counts,
    stream_investor_flows,
    stream_market_summary,
    stream_off_market_trades,
)

__all__ = [
    "IngestRun",
    "incremental_ingest",
    "stream_daily_line_counts",
    "stream_investor_flows",
    "stream_market_summary",
    "stream_off_market_trades",
]
