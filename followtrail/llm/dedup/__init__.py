"""Deduplication of exact substrings, near-duplicate documents and near-duplicate passages."""
