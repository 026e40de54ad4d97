"""Column expressions: text, JSON, hashing, URLs, markup and statistics."""
