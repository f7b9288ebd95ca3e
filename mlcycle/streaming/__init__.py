"""Structured Streaming jobs: table copy, sliding-window features, scoring,
and an audit of rows the watermark drops."""
