"""Micro-batch sinks and the live Structured Streaming jobs."""
