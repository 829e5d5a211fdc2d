"""Crawl, curate, classify and store web articles with Spark."""

__version__ = "0.1.0"
