"""CLI entry point for `python -m spokehouse` and `spark-submit`."""

from spokehouse.cli import main

if __name__ == "__main__":
    main()
