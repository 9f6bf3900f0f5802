"""Run with `python -m backhaul`, or pass this file to spark-submit."""

from backhaul.cli import main

main()
