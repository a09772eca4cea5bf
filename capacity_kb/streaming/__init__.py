"""Structured Streaming jobs: triggered index sync, weekly volumes, overflow alerts, streamed answers."""
