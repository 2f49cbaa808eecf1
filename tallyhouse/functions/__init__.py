"""Row-level functions for dates, numbers, text and JSON, implemented entirely with Spark built-ins."""
