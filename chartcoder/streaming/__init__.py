"""Structured Streaming jobs that incrementally update result tables, handling late, out-of-order and duplicate rows."""
