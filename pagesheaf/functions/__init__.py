"""Column functions for text, markup, URLs, category cells and timestamps. All run inside the JVM."""
