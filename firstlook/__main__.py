"""CLI entry point for ``python -m firstlook`` and ``spark-submit``."""

from firstlook.cli import main

if __name__ == "__main__":
    main()
