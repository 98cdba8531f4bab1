"""CLI entry point for ``python -m chartveil`` and ``spark-submit``."""

import sys

from chartveil.cli import main

if __name__ == "__main__":
    sys.exit(main())
