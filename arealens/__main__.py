"""CLI entry point for ``python -m arealens`` and ``spark-submit``."""

from arealens.cli import main

main()
