"""Entry point for ``python -m stakemap`` and spark-submit."""

from stakemap.cli import main

main()
