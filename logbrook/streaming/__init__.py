"""Structured Streaming jobs over broker topics and text streams."""
