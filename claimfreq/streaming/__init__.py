"""Structured Streaming jobs: claim totals and the policy change feed, kept up
to date incrementally with checkpointed, replay-safe per-batch upserts."""
