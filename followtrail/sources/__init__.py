"""Data sources and sinks: table definitions, the store, JSON exports and scratch storage."""
