"""Structured Streaming: ingest files as they arrive and keep live tables current."""
