"""Streaming versions of the batch jobs. Each run processes newly arrived files and then stops."""
