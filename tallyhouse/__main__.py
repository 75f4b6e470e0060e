"""CLI entry point for ``python -m tallyhouse`` and ``spark-submit tallyhouse/__main__.py``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
