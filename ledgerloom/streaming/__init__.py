"""Structured Streaming forms of the extract monitors, the quarantine and the load."""
