"""Fetch pipeline monitoring: runs, failures, calls and schema drift in the vendor's JSON."""
