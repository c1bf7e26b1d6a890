"""Structured Streaming jobs over arriving salary data."""
