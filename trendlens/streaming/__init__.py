"""Continuous jobs on Structured Streaming, with checkpointed state."""
