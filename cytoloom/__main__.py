"""Entry point for ``python -m cytoloom`` and ``spark-submit cytoloom/__main__.py``."""

import sys

from cytoloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
