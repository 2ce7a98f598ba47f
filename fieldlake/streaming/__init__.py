"""Restartable Structured Streaming jobs over landing folders and individual readings."""
