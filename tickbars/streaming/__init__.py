"""Structured Streaming jobs: the analytics of ``operators`` run on a tick stream."""
