"""CLI entry point for `python -m assayflow` and spark-submit."""

from assayflow.cli import main

if __name__ == "__main__":
    main()
