"""CLI entry point for ``python -m barsmith`` and ``spark-submit barsmith/__main__.py``."""

from barsmith.cli import main

if __name__ == "__main__":
    main()
