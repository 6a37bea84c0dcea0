"""Structured Streaming versions of the jobs. Each one resumes from its output directory."""
