"""CLI entry point for ``python -m remitlake`` and ``spark-submit``."""

from remitlake.cli import main

main()
