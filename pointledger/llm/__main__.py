"""Command-line interface for corpus jobs: `python -m pointledger.llm JOB DATA_DIR [options]`."""

from pointledger.cli import main
from pointledger.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
