"""Reusable DataFrame transformations: flow metering, correlation, encoding, ordering and similarity."""
