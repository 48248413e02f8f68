"""Structured Streaming jobs and stream-side operators."""
