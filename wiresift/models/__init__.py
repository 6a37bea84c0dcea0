"""Detectors and projections that are fitted on Spark, saved to a directory and applied as column expressions."""
