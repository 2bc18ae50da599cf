"""Structured Streaming jobs, replay-safe sinks and the batch replay of the stream semantics."""
