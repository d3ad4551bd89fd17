"""CLI entry point for ``python -m threadmill`` and ``spark-submit``."""

from threadmill.cli import main

if __name__ == "__main__":
    main()
