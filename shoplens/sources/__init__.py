"""Readers, declared schemas and sinks of the raw shop tables."""
