"""CLI entry point for ``python -m varve`` or ``spark-submit``."""

from varve.cli import main

main()
