"""Structured Streaming jobs that incrementally update a crawl database as files arrive."""
