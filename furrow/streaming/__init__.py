"""Structured Streaming forms of the incremental loads, restartable from a checkpoint."""
