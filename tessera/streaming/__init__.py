"""Structured Streaming jobs over record lines arriving as files."""
