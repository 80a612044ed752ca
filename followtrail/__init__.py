"""Track social media accounts on Spark: an account registry, snapshot history and analytics."""

__version__ = "0.1.0"
