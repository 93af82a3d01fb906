"""Structured Streaming forms of the refresh, the stale-table flags and dump parsing."""
