"""Structured Streaming jobs: the batch operators applied to record streams, with checkpointed progress."""
