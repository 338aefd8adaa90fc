"""CLI entry point for ``python -m quotehouse`` and ``spark-submit``."""

from quotehouse.cli import main

if __name__ == "__main__":
    main()
