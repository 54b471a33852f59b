"""CLI entry point. Run ``python -m tapweave``, or pass this file to ``spark-submit``."""

import sys

from tapweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
