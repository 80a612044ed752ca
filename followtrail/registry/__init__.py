"""The registry of tracked accounts, maintained through batch upserts and delete requests."""
