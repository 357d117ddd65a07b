"""Structured Streaming jobs.

The streaming jobs reuse the batch column logic and differ only in what the
event-time watermark allows: windows are appended once the watermark has
passed them, and rows later than the watermark may be dropped.  Every
query runs with a checkpoint folder, so a restart resumes from the last
committed offsets without losing or repeating output; file sinks commit
through their metadata log.
"""
from usagelens.streaming.open_sessions import stream_sessions

__all__ = [
    "stream_sessions",
]
