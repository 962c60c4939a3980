"""CLI entry point for ``python -m docketry`` and ``spark-submit docketry/__main__.py``."""

import sys

from docketry.cli import main

if __name__ == "__main__":
    sys.exit(main())
