"""Structured Streaming versions of the collection, landing and monitoring jobs."""
