"""Report tables for analyst-facing charts and summaries."""
