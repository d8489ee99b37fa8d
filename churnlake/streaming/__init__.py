"""Structured Streaming jobs: continuous bronze loads and continuously updated marts."""
