"""CLI entry point for ``python -m dialtally`` and ``spark-submit``."""

from dialtally.cli import main

main()
