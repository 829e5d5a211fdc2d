"""CLI entry point for ``python -m pagesheaf`` and ``spark-submit``."""

from pagesheaf.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
