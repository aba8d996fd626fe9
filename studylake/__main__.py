"""CLI entry point. Run with ``python -m studylake`` or pass this file to ``spark-submit``."""

from studylake.cli import main

main()
