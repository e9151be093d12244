"""Run the corpus operators with ``python -m stakemap.llm``."""

from stakemap.llm.cli import main

main()
