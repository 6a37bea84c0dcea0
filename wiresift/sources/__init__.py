"""Readers for logs, captures, dumps and flow tables, and writers for job outputs."""
