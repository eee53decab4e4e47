"""Streaming forms of the jobs with checkpointed progress and replay-safe
writes."""
