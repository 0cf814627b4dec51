"""CLI entry point for `python -m marketflow` and `spark-submit`."""

from marketflow.cli import main

if __name__ == "__main__":
    main()
