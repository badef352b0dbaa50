"""Structured Streaming jobs that update tables incrementally as rating and request files arrive."""
