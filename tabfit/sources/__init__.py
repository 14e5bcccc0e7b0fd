"""Readers that turn landing lines (one row per uploaded text line) into typed rows and rejects."""
