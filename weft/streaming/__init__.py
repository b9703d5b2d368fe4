"""Streaming and incremental versions of the counting, model and rating jobs:
Structured Streaming queries that keep stored tables current, and batch
merges that upsert each new batch into a stored table exactly once."""
