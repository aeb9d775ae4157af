"""Structured Streaming: replaying history, archiving, and link statistics."""
