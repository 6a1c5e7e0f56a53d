"""Structured Streaming jobs that update results incrementally, without a full recompute."""
