"""Row-level expressions, mostly Spark SQL strings, and a few small scalar helpers."""
