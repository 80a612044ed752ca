"""Reading and writing web archives (ISO 28500)."""
