"""CLI entry point for the corpus queries: ``python -m threadmill.llm QUERY DATA_DIR [options]``."""

from threadmill.cli import main
from threadmill.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
