"""Typed scans of stored tables and feeds, and the sinks jobs write to."""
