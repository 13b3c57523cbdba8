"""CLI entry point for ``python -m adrank`` and ``spark-submit``."""

from adrank.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
