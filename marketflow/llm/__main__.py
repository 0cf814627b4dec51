"""CLI entry point for the corpus jobs."""

from marketflow.cli import main
from marketflow.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
