"""End-to-end jobs. Each takes paths or DataFrames, writes an output directory and returns its main table."""
