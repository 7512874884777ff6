"""Structured Streaming jobs over scoring requests as they arrive."""
