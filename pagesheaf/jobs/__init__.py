"""Jobs that modify a crawl database. Each commits its tables atomically and can be rerun after an interruption."""
