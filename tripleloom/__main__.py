"""CLI entry point for ``python -m tripleloom`` and ``spark-submit``."""

from tripleloom.cli import main

if __name__ == "__main__":
    main()
