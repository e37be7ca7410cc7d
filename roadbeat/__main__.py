"""CLI entry point for `python -m roadbeat` and `spark-submit roadbeat/__main__.py`."""

from roadbeat.cli import main

main()
