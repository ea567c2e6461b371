"""Continuous refining of the raw category feeds with Structured Streaming."""
