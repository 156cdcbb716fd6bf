"""Incremental ingestion, deduplication, matching and counting with Structured Streaming.

Every stream keeps its progress (and state) in a checkpoint under a location the
caller may pass again to resume. Append streams use the file sink, which commits
each micro-batch exactly once. Stateful streams emit updated rows per micro-batch
through ``foreachBatch`` into a folder named by the batch id, so a replayed batch
overwrites its own output; readers take each key's latest version.
"""
