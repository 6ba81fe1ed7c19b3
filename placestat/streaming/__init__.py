"""Structured Streaming jobs over export files arriving in a folder."""
