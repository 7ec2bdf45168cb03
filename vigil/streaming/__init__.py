"""Structured Streaming jobs that maintain binned aggregates incrementally."""

from vigil.streaming.vital_bins import stream_vital_bins, vital_bins_stream

__all__ = ["stream_vital_bins", "vital_bins_stream"]
