"""CLI entry point for `python -m followtrail` and spark-submit."""

from followtrail.cli import main

if __name__ == "__main__":
    main()
