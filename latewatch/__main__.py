"""CLI entry point. Run ``python -m latewatch``, or pass this file to ``spark-submit``."""

import sys

from latewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
