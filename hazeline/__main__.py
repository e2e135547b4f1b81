"""CLI entry point for ``python -m hazeline`` and ``spark-submit``."""

from hazeline.cli import main

if __name__ == "__main__":
    main()
