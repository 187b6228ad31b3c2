"""Structured Streaming jobs: continuous panel upsert, value quarantine, bulk-file
ingest and request answering. Each survives a stop and restart from its
checkpoint without losing or doubling output."""
