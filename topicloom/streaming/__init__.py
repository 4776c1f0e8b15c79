"""Structured Streaming jobs that recover from restarts without data loss or duplication."""
