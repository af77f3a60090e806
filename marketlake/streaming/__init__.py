"""Structured Streaming jobs: incremental, restartable landing of raw files."""

from marketlake.streaming.raw_orders import start_raw_stream, stream_raw_orders

__all__ = ["start_raw_stream", "stream_raw_orders"]
