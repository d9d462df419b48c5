"""Readers: stored tables, record text files and layout configuration."""
