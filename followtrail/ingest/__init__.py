"""Vendor data ingestion: worklists, landed files, profile extraction and the scrape run."""
