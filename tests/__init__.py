"""Tests for the followtrail package."""
