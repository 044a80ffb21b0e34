"""CLI entry point. Run with ``python -m vidlake`` or pass this file to ``spark-submit``."""

import sys

from vidlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
