"""CLI entry point for ``python -m pledgecast`` and ``spark-submit``."""

from pledgecast.cli import main

if __name__ == "__main__":
    main()
