"""Structured Streaming jobs and ``foreachBatch`` sinks."""
