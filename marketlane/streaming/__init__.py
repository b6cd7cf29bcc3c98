"""Streaming sinks, runners and the running profit."""
