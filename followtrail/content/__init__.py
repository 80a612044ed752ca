"""Profile content analysis and change tracking for names, biographies and pictures."""
