"""Structured Streaming jobs for continuously arriving orders and lines."""
