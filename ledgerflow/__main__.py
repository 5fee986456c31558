"""Run as ``python -m ledgerflow``, or pass this file to ``spark-submit``."""

from ledgerflow.cli import main

main()
