"""Data sources and sinks: Parquet directories, the crawl database, SQLite files and the web."""
