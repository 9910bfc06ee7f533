"""CLI entry point for ``python -m headsign`` and ``spark-submit``."""

from headsign.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
