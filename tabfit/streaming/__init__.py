"""Structured Streaming jobs over landing folders that receive line files as they arrive."""
