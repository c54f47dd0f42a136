"""Structured Streaming forms of the pipeline: fan-out to bronze, stateful
windowed aggregates, keyed upserts per micro-batch and streaming joins."""
