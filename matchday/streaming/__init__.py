"""Checkpointed Structured Streaming jobs of the warehouse."""
